"""Bulk scoring of requests: encode answers, default, align to a manifest, score, band.

Every step is a column expression over the request table; the only joins are
to per-run tables (manifest, logistic parameters), whose rows are bounded by
the number of runs times the feature count.  A scored request never shuffles
by anything but its run, and adaptive execution splits a hot run.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.parsing import clean_site
from riskline.functions.quantiles import exact_median
from riskline.functions.rounding import round_half_even
from riskline.functions.time import seconds_between, utc_date, utc_month
from riskline.operators.evaluate import band_of
from riskline.spec import DEFAULT_THRESHOLD, HIGH_CUT

YES = "Yes"


@dataclass(frozen=True)
class FeatureSpec:
    """The feature catalog: order, kinds, defaults, bounds and display labels."""

    features: list[str]
    kinds: dict[str, str]
    defaults: dict[str, float | None]
    bounds: dict[str, tuple[float | None, float | None, bool]]
    labels: dict[str, str]
    fallback: list[str]

    @property
    def flags(self) -> list[str]:
        return [f for f in self.features if self.kinds[f] == "flag"]

    @property
    def numbers(self) -> list[str]:
        return [f for f in self.features if self.kinds[f] != "flag"]


def load_feature_spec(catalog: DataFrame) -> FeatureSpec:
    """Read the (fixed, 30-row) feature catalog into a driver-side spec."""
    rows = sorted(catalog.collect(), key=lambda r: r["position"])
    return FeatureSpec(
        features=[r["feature"] for r in rows],
        kinds={r["feature"]: r["kind"] for r in rows},
        defaults={r["feature"]: r["default_value"] for r in rows},
        bounds={r["feature"]: (r["min_value"], r["max_value"], bool(r["whole_number"])) for r in rows},
        labels={r["feature"]: r["display_label"] for r in rows},
        fallback=[r["feature"] for r in rows if r["fallback"]],
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with exact repeats removed (rows equal in request_id are copies)."""
    return requests.dropDuplicates(["request_id"])


def encode_yes_no(c) -> Column:
    """1.0 only when the answer is exactly 'Yes' (case and spaces matter), else 0.0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(YES), F.lit(1.0)).otherwise(F.lit(0.0))


def model_value(df: DataFrame, spec: FeatureSpec, feature: str) -> Column:
    """Model-ready value of one feature: flags encoded, null numbers defaulted, absent columns 0."""
    if feature not in df.columns:
        return F.lit(0.0)
    if spec.kinds.get(feature) == "flag":
        return encode_yes_no(feature)
    default = spec.defaults.get(feature)
    default = 0.0 if default is None else float(default)
    return F.coalesce(F.col(feature).cast("double"), F.lit(default))


def inputs_map(df: DataFrame, spec: FeatureSpec) -> Column:
    """map<feature, value> of every catalog feature of a request row."""
    kv = []
    for f in spec.features:
        kv += [F.lit(f), model_value(df, spec, f)]
    return F.create_map(*kv)


def run_manifests(training_runs: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(run_id, manifest): the run's features when non-empty, else the fallback features."""
    fallback = F.array(*[F.lit(f) for f in spec.fallback])
    return training_runs.select("run_id", F.when(F.size("features") > 0, F.col("features"))
                                .otherwise(fallback).alias("manifest"))


def with_manifest(requests: DataFrame, training_runs: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Attach each request's manifest; unknown runs use the fallback features."""
    fallback = F.array(*[F.lit(f) for f in spec.fallback])
    m = run_manifests(training_runs, spec)
    return (requests.join(m, "run_id", "left")
            .withColumn("manifest", F.coalesce(F.col("manifest"), fallback)))


def request_model_inputs(requests: DataFrame, training_runs: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row per (request, manifest feature) with its model-ready value."""
    r = with_manifest(distinct_requests(requests), training_runs, spec)
    r = r.select("request_id", inputs_map(r, spec).alias("_in"),
                 F.posexplode("manifest").alias("_pos", "feature"))
    return r.select("request_id", "feature", (F.col("_pos") + 1).alias("position"),
                    F.coalesce(F.element_at("_in", F.col("feature")), F.lit(0.0)).alias("value"))


def violation_reason(value: Column, lo, hi, whole: bool) -> Column:
    """'below', 'above' or 'fractional' (bounds win), else null."""
    out = F.lit(None).cast("string")
    cond = F.when(F.lit(False), out)
    if lo is not None:
        cond = cond.when(value < F.lit(float(lo)), F.lit("below"))
    if hi is not None:
        cond = cond.when(value > F.lit(float(hi)), F.lit("above"))
    if whole:
        cond = cond.when(value != F.floor(value), F.lit("fractional"))
    return cond


def bounded_numbers(spec: FeatureSpec) -> list[str]:
    return [f for f in spec.numbers if spec.bounds[f][0] is not None or spec.bounds[f][1] is not None]


def request_range_violations(requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(request, feature) pairs whose defaulted numeric value breaks the catalog bounds."""
    r = distinct_requests(requests)
    checks = []
    for f in bounded_numbers(spec):
        if f not in r.columns:
            continue
        v = model_value(r, spec, f)
        lo, hi, whole = spec.bounds[f]
        checks.append(F.struct(F.lit(f).alias("feature"), v.alias("value"),
                               violation_reason(v, lo, hi, whole).alias("reason")))
    long = r.select("request_id", F.explode(F.array(*checks)).alias("_c"))
    return long.where(F.col("_c.reason").isNotNull()).select("request_id", "_c.feature", "_c.value", "_c.reason")


def request_answer_audit(requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per (site as stored, flag question, answer text): requests and how the answer encodes."""
    r = distinct_requests(requests)
    flags = [f for f in spec.flags if f in r.columns]
    long = r.select("site_code", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("answer")) for f in flags])).alias("_a"))
    g = long.groupBy("site_code", F.col("_a.feature").alias("feature"), F.col("_a.answer").alias("answer")) \
        .agg(F.count(F.lit(1)).alias("requests"))
    return g.select("site_code", "feature", "answer", encode_yes_no("answer").cast("int").alias("encoded"),
                    "requests")


def logistic_runs(model_params: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Completed runs with logistic parameters: (run_id, intercept, params array by position)."""
    p = model_params.where(F.col("model") == "logistic_regression").dropDuplicates(["run_id", "feature"])
    per_run = p.groupBy("run_id").agg(
        F.first("intercept", ignorenulls=True).alias("intercept"),
        F.sort_array(F.collect_list(F.struct(
            "position", "feature",
            # A missing coefficient contributes nothing, as a missing center or scale is neutral.
            F.coalesce("coefficient", F.lit(0.0)).alias("coefficient"),
            F.coalesce("center", F.lit(0.0)).alias("center"),
            F.when(F.coalesce("scale", F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("scale")).alias("scale")))
        ).alias("params"))
    done = training_runs.where(F.col("status") == "completed").select("run_id")
    return per_run.join(done, "run_id")


def _violations(params: Column, inputs: Column, spec: FeatureSpec) -> Column:
    """Manifest numeric features whose value breaks bounds, in manifest order."""
    checks = {}
    for f in bounded_numbers(spec):
        lo, hi, whole = spec.bounds[f]
        checks[f] = (lo, hi, whole)

    def bad(p):
        v = F.element_at(inputs, p["feature"])
        cond = F.lit(False)
        for f, (lo, hi, whole) in checks.items():
            c = F.lit(False)
            if lo is not None:
                c = c | (v < F.lit(float(lo)))
            if hi is not None:
                c = c | (v > F.lit(float(hi)))
            if whole:
                c = c | (v != F.floor(v))
            cond = cond | ((p["feature"] == F.lit(f)) & F.coalesce(c, F.lit(False)))
        return cond

    return F.transform(F.filter(params, bad), lambda p: p["feature"])


SCORED_COLUMNS = ["request_id", "run_id", "site_code", "probability", "risk_probability", "selected_threshold",
                  "risk_category", "severity", "recommendation", "violations"]


def score_with_logistic(requests: DataFrame, lr_runs: DataFrame, band_messages: DataFrame,
                        spec: FeatureSpec, high: float = HIGH_CUT) -> DataFrame:
    """Score (already de-duplicated) requests with their run's logistic parameters."""
    r = requests.join(lr_runs, "run_id")
    inputs = inputs_map(r, spec)
    r = r.withColumn("_in", inputs)

    def term(acc, p):
        x = F.coalesce(F.element_at(F.col("_in"), p["feature"]), F.lit(0.0))
        return acc + p["coefficient"] * (x - p["center"]) / p["scale"]

    z = F.aggregate("params", F.coalesce(F.col("intercept"), F.lit(0.0)).cast("double"), term)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    thr = F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD))
    scored = r.select("request_id", "run_id", "site_code", "requested_at", "patient_id", prob.alias("probability"),
                      thr.alias("selected_threshold"), _violations(F.col("params"), F.col("_in"), spec).alias("violations"))
    scored = scored.withColumn("risk_probability", round_half_even(F.col("probability"), 4)) \
        .withColumn("risk_category", band_of("probability", "selected_threshold", high))
    msgs = F.broadcast(band_messages.select(F.col("band").alias("risk_category"), "severity", "recommendation"))
    return scored.join(msgs, "risk_category", "left")


def batch_score_requests(requests: DataFrame, model_params: DataFrame, training_runs: DataFrame,
                         band_messages: DataFrame, spec: FeatureSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every distinct request whose run is completed and has logistic parameters.

    ``keep`` names request columns to carry along: ``requested_at``, ``patient_id``.
    """
    out = score_with_logistic(distinct_requests(requests), logistic_runs(model_params, training_runs),
                              band_messages, spec)
    return out.select(*SCORED_COLUMNS, *keep)


def request_quarantine(requests: DataFrame, model_params: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Distinct requests that cannot be scored, with the reason."""
    r = distinct_requests(requests)
    status = training_runs.select("run_id", "status")
    lr = model_params.where(F.col("model") == "logistic_regression").select("run_id").distinct() \
        .withColumn("_lr", F.lit(True))
    j = r.join(status, "run_id", "left").join(lr, "run_id", "left")
    reason = (F.when(F.col("status").isNull(), F.lit("unknown_run"))
              .when(F.col("status") != "completed", F.concat(F.lit("run_"), F.col("status")))
              .when(F.col("_lr").isNull(), F.lit("no_logistic_model")))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("request_id", "run_id", "site_code", "requested_at", "arrived_at", "reason")


def scoring_counts(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """One-row audit: rows read, repeats removed, requests scored."""
    a = requests.agg(F.count(F.lit(1)).alias("rows_read"), F.countDistinct("request_id").alias("_d"))
    b = scored.agg(F.count(F.lit(1)).alias("scored"))
    return a.crossJoin(b).select("rows_read", (F.col("rows_read") - F.col("_d")).alias("repeats_removed"), "scored")


def request_risk_display(scored: DataFrame) -> DataFrame:
    """Percent strings for probability (2 places) and threshold (whole), and a [0, 1] progress value."""
    p = F.col("probability")
    pct = F.rint(p * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0)
    return scored.select(
        "request_id",
        F.when(p.isNotNull(), F.format_string("%.2f%%", pct)).alias("probability_text"),
        F.format_string("%d%%", F.rint(F.col("selected_threshold") * F.lit(100.0)).cast("long")).alias("threshold_text"),
        F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))).alias("progress"),
    )


def request_input_summary(inputs: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(request, feature) inputs with a readable label (the feature name when the catalog lacks it)."""
    labels = F.create_map(*[x for f, lab in spec.labels.items() for x in (F.lit(f), F.lit(lab))])
    return inputs.select("request_id", "feature", "position",
                         F.coalesce(F.try_element_at(labels, F.col("feature")), F.col("feature")).alias("label"),
                         "value")


def request_latency(requests: DataFrame, late_seconds: float = 86_400.0) -> DataFrame:
    """Per (site as stored, UTC request day): requests, exact median and max lag, late requests."""
    r = distinct_requests(requests).select(
        "site_code", utc_date("requested_at").alias("day"),
        seconds_between(F.col("requested_at"), F.col("arrived_at")).alias("lag"))
    agg = r.groupBy("site_code", "day").agg(F.count(F.lit(1)).alias("requests"), F.max("lag").alias("max_lag"),
                                            F.count_if(F.col("lag") > late_seconds).alias("late"))
    med = exact_median(r, ["site_code", "day"], "lag", out="median_lag").drop("present")
    return agg.join(med, ["site_code", "day"], "left").select(
        "site_code", "day", "requests", "median_lag", "max_lag", "late")


def site_band_mix(scored: DataFrame) -> DataFrame:
    """Per (clean site, UTC request month, band): scored requests and their share of the month."""
    from pyspark.sql import Window
    g = scored.groupBy(clean_site("site_code").alias("site"), utc_month("requested_at").alias("month"),
                       "risk_category").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("site", "month")
    return g.withColumn("share", F.col("requests") / F.sum("requests").over(w))


MODEL_SCORED_SCHEMA = ("request_id long, run_id long, site_code string, model string, probability double, "
                       "risk_probability double, selected_threshold double, risk_category string, severity string, "
                       "recommendation string, violations array<string>")


def saved_model_inputs(requests: DataFrame, manifests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """De-duplicated requests of the runs in ``manifests`` (run_id, manifest), ready for the runs' saved models.

    Gives the value of every catalog feature, the threshold to use, and the features of
    the run's manifest whose values break their bounds.
    """
    r = requests.join(manifests, "run_id")
    r = r.withColumn("_in", inputs_map(r, spec))
    listed = F.transform("manifest", lambda f: F.struct(f.alias("feature")))
    return r.select("request_id", "run_id", "site_code", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("selected_threshold"),
                    _violations(listed, F.col("_in"), spec).alias("violations"), *[model_value(r, spec, f).alias(f) for f in spec.features])


def with_risk_band(scored: DataFrame, band_messages: DataFrame, high: float = HIGH_CUT) -> DataFrame:
    """Requests scored by saved models with their rounded risk, band and advice, as ``MODEL_SCORED_SCHEMA`` states."""
    out = scored.withColumn("risk_probability", round_half_even(F.col("probability"), 4)) \
        .withColumn("risk_category", band_of("probability", "selected_threshold", high))
    msgs = F.broadcast(band_messages.select(F.col("band").alias("risk_category"), "severity", "recommendation"))
    return out.join(msgs, "risk_category", "left").select(*(c.split()[0] for c in MODEL_SCORED_SCHEMA.split(", ")))
