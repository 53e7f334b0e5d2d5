"""Models in use: why a request scored as it did, input drift, later outcomes, and worklists of pending records."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.joins import join_null_safe
from riskline.functions.parsing import clean_site, parse_number, trim_spaces
from riskline.functions.quantiles import exact_median
from riskline.functions.rounding import round_half_even
from riskline.functions.running import running_totals
from riskline.functions.time import utc_date, utc_month
from riskline.operators import cohort
from riskline.operators.scoring import FeatureSpec, distinct_requests, inputs_map, model_value
from riskline.plans.storage import shared_root
from riskline.spec import FEATURES, LABEL, MISSING_TOKEN


def stored_logistic(model_params: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Completed runs with their logistic parameters as stored: (run_id, created_at, site_code, params)."""
    params = (model_params.where(F.col("model") == "logistic_regression").dropDuplicates(["run_id", "feature"])
              .groupBy("run_id").agg(F.collect_list(F.struct(
                  "position", "feature", "fill_value", "intercept", "coefficient", "center", "scale")).alias("params")))
    done = training_runs.where(F.col("status") == "completed").select("run_id", "created_at", clean_site("site_code").alias("site_code"))
    return done.join(params, "run_id")


def _contribution(p, x: Column) -> Column:
    """Log-odds that input ``x`` adds; null without one of the parameters or with a scale of 0."""
    return F.try_divide(p["coefficient"] * (x - p["center"]), p["scale"])


def request_risk_contributions(requests: DataFrame, model_params: DataFrame, training_runs: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per scored request and input: its value and what it adds to the log-odds, strongest first.

    A request's inputs are ranked inside its own row, so nothing is shuffled by request.
    """
    r = distinct_requests(requests).join(stored_logistic(model_params, training_runs).select("run_id", "params"), "run_id")
    r = r.select("request_id", "params", inputs_map(r, spec).alias("_in"))

    def reason(p):
        x = F.coalesce(F.try_element_at("_in", p["feature"]), F.lit(0.0))
        c = _contribution(p, x)
        return F.struct(c.isNull().alias("absent"), (-c).alias("falling"), p["position"].alias("position"),
                        p["feature"].alias("feature"), x.alias("value"), c.alias("contribution"))

    ranked = r.select("request_id", F.posexplode(F.array_sort(F.transform("params", reason))).alias("_at", "c"))
    return ranked.select("request_id", "c.feature", "c.value", "c.contribution", (F.col("_at") + 1).alias("rank"))


def _with_all_sites(counts: DataFrame) -> DataFrame:
    """Add the counts over all sites (site_code null) to (site_code, feature, value, rows)."""
    overall = counts.groupBy("feature", "value").agg(F.sum("rows").alias("rows")).withColumn("site_code", F.lit(None).cast("string"))
    return counts.unionByName(overall)


def serving_input_drift(clean: DataFrame, requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per site (null for all) and feature: the largest gap between the cumulative shares of trained and served values.

    Both sides collapse to counts per distinct value before they meet.  The cohort is
    read once: its medians come from the same counts.
    """
    keys = ["site_code", "feature"]
    shared_root(clean.sparkSession)
    trained = _with_all_sites(cohort.unpivot_features(clean).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("rows")).checkpoint())
    known = trained.where("value is not null").select(*keys, F.col("value").alias("_v"), F.col("rows").alias("_c"))
    medians = exact_median(known, keys, "value", histogram=True).select(*keys, "median")
    trained = join_null_safe(trained, medians, keys, "left").select(*keys, F.coalesce("value", "median", F.lit(0.0)).alias("value"), "rows")
    r = distinct_requests(requests)
    r = r.withColumns({f: F.when(~F.isnan(f), F.col(f)) for f in spec.numbers if f in r.columns})
    served = r.select(clean_site("site_code").alias("site_code"), *[model_value(r, spec, f).alias(f) for f in spec.features])
    served = _with_all_sites(cohort.unpivot_features(served, spec.features).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("rows")))
    none = F.lit(0).cast("long")
    both = trained.select(*keys, "value", F.col("rows").alias("trained"), none.alias("served")).unionByName(
        served.select(*keys, "value", none.alias("trained"), F.col("rows").alias("served")))
    both = both.groupBy(*keys, "value").agg(F.sum("trained").alias("trained"), F.sum("served").alias("served"))
    part = F.floor(F.least(F.greatest(F.col("value"), F.lit(-1e9)), F.lit(1e9)))
    run = running_totals(both, keys, part, ["value"], {"trained_rows": "trained", "served_rows": "served"}) \
        .where("all_trained_rows > 0 and all_served_rows > 0")
    gap = F.abs(F.col("trained_rows") / F.col("all_trained_rows") - F.col("served_rows") / F.col("all_served_rows"))
    return run.groupBy(*keys).agg(
        F.max("all_trained_rows").alias("trained_rows"), F.max("all_served_rows").alias("served_rows"),
        F.sum(F.col("value") * F.col("trained") / F.col("all_trained_rows")).alias("trained_mean"),
        F.sum(F.col("value") * F.col("served") / F.col("all_served_rows")).alias("served_mean"), F.max(gap).alias("drift"))


def _pending_versions(screenings: DataFrame) -> DataFrame:
    """Record versions that await a biopsy, with their features and the ``months`` at whose start they are current.

    A version is current from its receipt until the record's next one, so one pass
    over the versions serves all months.
    """
    pending = F.coalesce(trim_spaces(LABEL) == MISSING_TOKEN, F.lit(False))
    values = F.create_map(*[x for f in FEATURES for x in (F.lit(f), parse_number(f))])
    versions = screenings.select("record_id", "received_at", clean_site("site_code").alias("site_code"),
                                 F.when(pending, values).alias("inputs")).groupBy("record_id", "received_at").agg(
        F.first("site_code").alias("site_code"), F.first("inputs").alias("inputs"))
    following = F.lead("received_at").over(Window.partitionBy("record_id").orderBy("received_at"))
    versions = versions.withColumn("_next", following).where(F.col("inputs").isNotNull())
    end = screenings.agg(F.add_months(utc_month(F.max("received_at")), 1).alias("_end"))
    first, last = F.add_months(utc_month("received_at"), 1), F.coalesce(utc_month("_next"), F.col("_end"))
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    versions = versions.crossJoin(F.broadcast(end)).select("record_id", "received_at", "site_code", "inputs", months.alias("months"))
    return versions.where(F.col("months").isNotNull())


def pending_triage(screenings: DataFrame, training_runs: DataFrame, model_params: DataFrame) -> DataFrame:
    """Worklists per month start and site of the records without a biopsy result, riskiest first.

    A site's records are scored by its latest logistic model, or by the latest one
    for all sites where it has none of its own.  A record is scored once, however many
    months it waits.
    """
    latest = stored_logistic(model_params, training_runs).groupBy("site_code").agg(
        F.max_by(F.struct("run_id", "params"), F.struct("created_at", "run_id")).alias("own"))
    shared = latest.where(F.col("site_code").isNull()).select(F.col("own").alias("shared"))
    rows = _pending_versions(screenings).join(latest.where(F.col("site_code").isNotNull()), "site_code", "left")
    rows = rows.join(F.broadcast(shared), F.lit(True), "left").withColumn("run", F.coalesce("own", "shared")).where("run is not null")

    def term(z, p):
        return z + _contribution(p, F.coalesce(F.try_element_at("inputs", p["feature"]), p["fill_value"]))

    known = F.forall("run.params", lambda p: p["intercept"].isNotNull())
    intercept = F.when(known, F.element_at("run.params", 1)["intercept"]).cast("double")
    scored = rows.select("months", "record_id", "site_code", "received_at", "run.run_id",
                         (1 / (1 + F.exp(-F.aggregate("run.params", intercept, term)))).alias("probability"))
    shared_root(screenings.sparkSession)
    scored = scored.checkpoint().withColumns({"_p": round_half_even(F.col("probability")), "_one": F.lit(1), "month": F.explode("months")}).drop("months")
    part = F.coalesce(F.floor((1 - F.col("_p")) * 100), F.lit(101))
    ranked = running_totals(scored, ["month", "site_code"], part, [F.desc_nulls_last("_p"), "received_at", "record_id"], {"rank": "_one"})
    return ranked.select("month", "record_id", "site_code", "received_at", "run_id", "probability", F.col("rank").cast("int").alias("rank"))


def next_outcomes(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Add ``outcome``: the label of the patient's first cleaned record visited on or after the day of the request.

    Requests and visits are sorted together, a patient's month at a time; a request
    with no later visit in its month takes the first one of a later month.  So
    neither a patient with very many rows nor the pairs of them land in one task.
    """
    day = utc_date("requested_at")
    asked = requests.where(F.col("patient_id").isNotNull()).withColumns({"_day": day, "_id": F.lit(None).cast("long")})
    visits = clean.select("patient_id", F.col("visit_date").alias("_day"), F.col("record_id").alias("_id"),
                          F.struct("label").alias("_seen"))
    rows = asked.unionByName(visits, allowMissingColumns=True).withColumn("_month", F.trunc("_day", "month"))
    months = rows.groupBy("patient_id", "_month").agg(
        F.min_by("_seen", F.when(F.col("_seen").isNotNull(), F.struct("_day", "_id"))).alias("_first"))
    later = Window.partitionBy("patient_id").orderBy(F.desc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("patient_id", "_month", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    # Latest day first; on a day, visits come before requests, the lowest record last.
    same = Window.partitionBy("patient_id", "_month").orderBy(F.desc("_day"), F.desc_nulls_last("_id")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_found", F.last("_seen", ignorenulls=True).over(same)).where(F.col("_id").isNull())
    found = found.join(months, ["patient_id", "_month"]).withColumn("outcome", F.coalesce("_found", "_later")["label"])
    unknown = requests.where(F.col("patient_id").isNull()).withColumn("outcome", F.lit(None).cast("int"))
    return found.select(*requests.columns, "outcome").unionByName(unknown)


def request_outcome_review(scored: DataFrame, clean: DataFrame) -> DataFrame:
    """Per run and risk band: scored requests, those followed by a biopsy result, and how often it was positive."""
    r = next_outcomes(scored.select("run_id", "risk_category", "probability", "patient_id", "requested_at"), clean)
    followed = F.col("outcome").isin(0, 1)
    return r.groupBy("run_id", "risk_category").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(followed).alias("followed"), F.count_if(F.col("outcome") == 1).alias("positives"),
        F.avg(F.when(followed, F.col("probability"))).alias("mean_probability")).select(
        "run_id", "risk_category", "requests", "followed", "positives",
        F.try_divide("positives", "followed").alias("positive_rate"), "mean_probability")
