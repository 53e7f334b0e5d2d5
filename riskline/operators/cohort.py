"""Cohort statistics: profile, class balance, split quotas, medians, scaling, weights.

Every statistic is computed per site and for all sites together (site_code
null).  Scoped statistics aggregate per site first and roll the small per-site
results up, so no row is duplicated to build the all-sites scope.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.joins import join_null_safe
from riskline.functions.quantiles import exact_median, value_histogram
from riskline.spec import FEATURES, SEED, TEST_FRACTION

SITE = "site_code"
#: Stands for all sites where rows are matched with runs; no site code looks like it.
ALL_SITES = "\u0000all"


def dataset_profile(clean: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Clean rows, feature count and distinct patients per site and overall."""
    return (clean.rollup(SITE)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("patient_id").alias("patients"))
            .select(SITE, "rows", F.lit(len(features)).alias("features"), "patients"))


def class_counts(clean: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Rows per (scope, label), plus the all-sites rows (site_code null) when scoped by site."""
    scope = [SITE] if scope is None else scope
    per = clean.groupBy(*scope, "label").agg(F.count(F.lit(1)).alias("rows"))
    if scope == [SITE]:
        total = per.groupBy("label").agg(F.sum("rows").alias("rows")).select(
            F.lit(None).cast("string").alias(SITE), "label", "rows")
        per = per.unionByName(total)
    return per


def class_distribution(clean: DataFrame) -> DataFrame:
    """Rows and share per class, ranked largest first (ties to the lower label)."""
    per = class_counts(clean)
    w_all = Window.partitionBy(SITE)
    w_rank = Window.partitionBy(SITE).orderBy(F.desc("rows"), F.asc("label"))
    return per.select(SITE, "label", "rows",
                      (F.col("rows") / F.sum("rows").over(w_all)).alias("share"),
                      F.row_number().over(w_rank).alias("rank"))


def split_quotas(counts: DataFrame, scope: list[str], test_fraction=TEST_FRACTION) -> DataFrame:
    """Exact per-class train/test quotas from class counts (one row per scope and label).

    Test size is ceil(fraction * n).  Class c gets floor(n_c * n_train / n)
    training rows; spare seats go to the largest remainders, lower label first.
    ``test_fraction`` may be a number or a column name of ``counts``.
    """
    frac = F.col(test_fraction) if isinstance(test_fraction, str) else F.lit(float(test_fraction))
    w = Window.partitionBy(*scope)
    c = (counts.withColumn("_n", F.sum("rows").over(w))
         .withColumn("_test", F.ceil(frac.cast("decimal(20,10)") * F.col("_n")).cast("long"))
         .withColumn("_ntrain", F.col("_n") - F.col("_test"))
         .withColumn("_prod", F.col("rows") * F.col("_ntrain"))
         .withColumn("_base", F.floor(F.col("_prod") / F.col("_n")).cast("long"))
         .withColumn("_rem", F.col("_prod") - F.col("_base") * F.col("_n")))
    c = c.withColumn("_spare", F.col("_ntrain") - F.sum("_base").over(w))
    w_rem = Window.partitionBy(*scope).orderBy(F.desc("_rem"), F.asc("label"))
    c = c.withColumn("_order", F.row_number().over(w_rem))
    train = F.col("_base") + F.when(F.col("_order") <= F.col("_spare"), 1).otherwise(0)
    return c.select(*scope, "label", train.cast("long").alias("train_rows"),
                    (F.col("rows") - train).cast("long").alias("test_rows"))


def stratified_split_sizes(clean: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Train and test counts per class, per site and overall."""
    return split_quotas(class_counts(clean), [SITE], test_fraction)


def split_hash(seed_col, key_col):
    """Seeded, partition-independent ordering key of a record."""
    return F.xxhash64(seed_col, key_col)


def stratified_split(clean: DataFrame, scope: list[str] | None = None, quotas: DataFrame | None = None,
                     test_fraction=TEST_FRACTION, seed=SEED, bucket_bits: int = 16) -> DataFrame:
    """Assign each row of ``clean`` to 'train' or 'test' with exact class quotas.

    Rows are ordered by a seeded hash of record_id (ties by record_id); the
    first ``train_rows`` of each class train.  Instead of ranking a whole class
    in one task, rows are counted per (scope, label, hash bucket): whole buckets
    below the cut go to train, above it to test, and only the single boundary
    bucket per class is ranked.  ``seed`` may be a number or a column name.
    Returns the input columns plus ``split``.
    """
    scope = [] if scope is None else scope
    if quotas is None:
        quotas = split_quotas(class_counts(clean, scope), scope, test_fraction)
    seed_col = F.col(seed) if isinstance(seed, str) else F.lit(int(seed))
    h = split_hash(seed_col, F.col("record_id"))
    keyed = clean.withColumn("_h", h).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits).cast("int"))
    skeys = scope + ["label"]
    per_bucket = keyed.groupBy(*skeys, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*skeys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = (join_null_safe(per_bucket, quotas.select(*skeys, "train_rows"), skeys)
                  .withColumn("_end", F.sum("_bn").over(w))
                  .withColumn("_start", F.col("_end") - F.col("_bn"))
                  .withColumn("_kind", F.when(F.col("_end") <= F.col("train_rows"), F.lit("train"))
                              .when(F.col("_start") >= F.col("train_rows"), F.lit("test"))
                              .otherwise(F.lit("edge")))
                  .select(*skeys, "_bucket", "_kind", "_start", "train_rows"))
    tagged = join_null_safe(keyed, per_bucket, skeys + ["_bucket"])
    whole = tagged.where(F.col("_kind") != "edge").withColumn("split", F.col("_kind"))
    wr = Window.partitionBy(*skeys, "_bucket").orderBy("_h", "record_id")
    edge = (tagged.where(F.col("_kind") == "edge")
            .withColumn("_r", F.col("_start") + F.row_number().over(wr))
            .withColumn("split", F.when(F.col("_r") <= F.col("train_rows"), F.lit("train"))
                        .otherwise(F.lit("test"))))
    cols = clean.columns + ["split"]
    return whole.select(*cols).unionByName(edge.select(*cols))


def unpivot_features(clean: DataFrame, features: list[str] = FEATURES, keep: list[str] | None = None) -> DataFrame:
    """Long form (keep..., feature, value) of the feature columns; nulls kept."""
    keep = [SITE] if keep is None else keep
    kv = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                             for f in features])).alias("_kv")
    return clean.select(*keep, kv).select(*keep, "_kv.feature", "_kv.value")


def _all_feature_grid(clean: DataFrame, scope: list[str], features: list[str]) -> DataFrame:
    spark = clean.sparkSession
    feats = spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, _pos int")
    scopes = clean.select(*scope).distinct() if scope else spark.range(1).select()
    return scopes.crossJoin(F.broadcast(feats))


def feature_medians(clean: DataFrame, features: list[str] = FEATURES, scope: list[str] | None = None,
                    with_all_sites: bool = True) -> DataFrame:
    """Exact median and non-null count per (scope, feature); an all-null feature gets 0.

    With the default site scope, rows with site_code null cover all sites.
    """
    scope = [SITE] if scope is None else scope
    all_sites = with_all_sites and scope == [SITE]
    hist = value_histogram(unpivot_features(clean, features, keep=scope), scope + ["feature"], "value")
    if all_sites:
        # Roll the small per-site histograms up to the all-sites scope.
        hist = hist.unionByName(hist.groupBy("feature", "_v").agg(F.sum("_c").alias("_c"))
                                .withColumn(SITE, F.lit(None).cast("string")))
    med = exact_median(hist, scope + ["feature"], "value", histogram=True)
    grid_src = clean.select(*scope).distinct()
    if all_sites:
        grid_src = grid_src.unionByName(grid_src.limit(1).select(F.lit(None).cast("string").alias(SITE)))
    grid = _all_feature_grid(grid_src, scope, features)
    out = join_null_safe(grid, med, scope + ["feature"], "left")
    return out.select(*scope, "feature", F.coalesce("median", F.lit(0.0)).alias("median"),
                      F.coalesce("present", F.lit(0)).cast("long").alias("present"))


def approx_feature_medians(clean: DataFrame, features: list[str] = FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per (site, feature) from a mergeable quantile sketch.

    The returned value is present in the column and its rank is within
    ``present / accuracy`` of the middle rank; ``present`` is exact.  Sites and all sites
    together come from one pass, in which a row feeds the sketches of all its features.
    """
    both = clean.select(F.explode(F.array(F.struct(F.lit(False).alias("_all"), F.col(SITE)), F.struct(F.lit(True).alias("_all"), F.lit(None).cast("string").alias(SITE)))).alias("_scope"),
                        *[F.col(f).cast("double").alias(f) for f in features])
    found = both.groupBy("_scope").agg(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.percentile_approx(f, 0.5, accuracy), F.lit(0.0)).alias("median"),
                                                  F.count(f).alias("present")).alias(f) for f in features])
    return found.select(F.col(f"_scope.{SITE}").alias(SITE), F.explode(F.array(*features)).alias("_f")).select(SITE, "_f.feature", "_f.median", "_f.present")


def fill_missing(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace nulls of each feature with its fill value."""
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(float(v))) for f, v in fills.items()})


def standard_scale_stats(clean: DataFrame, features: list[str] = FEATURES,
                         medians: DataFrame | None = None) -> DataFrame:
    """Mean and population deviation (1 for a constant column) of median-filled features.

    Each null contributes its scope's median, so the moments come from the
    non-null sums plus ``missing * median`` terms: no row is re-read after
    the medians are known.
    """
    medians = feature_medians(clean, features) if medians is None else medians
    long = unpivot_features(clean, features)
    per_site = long.groupBy(SITE, "feature").agg(
        F.count(F.lit(1)).alias("_n"), F.count("value").alias("_p"),
        F.sum("value").alias("_s"), F.sum(F.col("value") * F.col("value")).alias("_ss"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    overall = per_site.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ["_n", "_p", "_s", "_ss"]],
                                              F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")) \
        .withColumn(SITE, F.lit(None).cast("string"))
    moments = join_null_safe(per_site.unionByName(overall), medians.select(SITE, "feature", "median"),
                             [SITE, "feature"])
    m = F.col("median")
    miss = F.col("_n") - F.col("_p")
    s = F.coalesce(F.col("_s"), F.lit(0.0)) + miss * m
    ss = F.coalesce(F.col("_ss"), F.lit(0.0)) + miss * m * m
    mean = s / F.col("_n")
    var = F.greatest(ss / F.col("_n") - mean * mean, F.lit(0.0))
    std = F.sqrt(var)
    # The filled column is constant exactly when its smallest and largest values agree;
    # test that directly rather than trusting a variance that rounding may leave just above 0.
    lo = F.least(F.col("_lo"), F.when(miss > 0, m))
    hi = F.greatest(F.col("_hi"), F.when(miss > 0, m))
    constant = F.coalesce(lo == hi, F.lit(True))
    return moments.select(SITE, "feature", F.when(constant, F.coalesce(lo, m)).otherwise(mean).alias("center"),
                          F.when(constant | (std == 0), F.lit(1.0)).otherwise(std).alias("scale"))


def balanced_weights(clean: DataFrame) -> DataFrame:
    """Class weight n / (k * n_c) per site and overall."""
    per = class_counts(clean)
    w = Window.partitionBy(SITE)
    return per.select(SITE, "label", "rows",
                      (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"))


def feature_missing_profile(clean: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per site and feature: clean records, those with the feature missing, and the share."""
    agg = clean.groupBy(SITE).agg(F.count(F.lit(1)).alias("records"),
                                  *[F.count_if(F.col(f).isNull()).alias(f) for f in features])
    long = agg.select(SITE, "records", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("missing")) for f in features])).alias("_kv"))
    return long.select(SITE, "_kv.feature", "records", "_kv.missing",
                       (F.col("_kv.missing") / F.col("records")).alias("missing_share"))


def _counts_as_of(clean: DataFrame, cuts: DataFrame, features: list[str]) -> DataFrame:
    """How often each value of a feature occurs up to each cut-off: (_scope, _k, feature, _v, _c).

    ``cuts`` has (_scope, cuts): the ascending cut-off times of a site, or of all sites.
    Rows are counted once, at the first cut-off that takes them in.  A running total
    per value then holds from each cut-off at which it grows until the next one.
    """
    rows = clean.withColumn("_scope", F.explode(F.array(SITE, F.lit(ALL_SITES)))).join(cuts, "_scope")
    rows = rows.withColumns({"_k": F.size(F.filter("cuts", lambda c: c < F.col("received_at"))), "_end": F.size("cuts")}).where("_k < _end")
    added = value_histogram(unpivot_features(rows, features, keep=["_scope", "_k", "_end"]), ["_scope", "_k", "_end", "feature"], "value")
    steps = Window.partitionBy("_scope", "feature", "_v").orderBy("_k")
    until = F.coalesce(F.lead("_k").over(steps), F.col("_end")) - 1
    total = F.sum("_c").over(steps.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = added.select("_scope", "feature", "_v", total.alias("_c"), F.sequence("_k", until).alias("_held"))
    return held.select("_scope", F.explode("_held").alias("_k"), "feature", "_v", "_c")


def medians_as_of(clean: DataFrame, runs: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Exact median per (run, feature) over the run's cohort, 0 when the cohort has no value.

    A run's cohort is the cleaned rows of its site (all sites when its site is
    null) received at or before its ``created_at``.  Cohorts of a site are nested in
    time, so medians are found once per site and cut-off, and runs look theirs up.
    """
    runs = runs.select("run_id", F.coalesce("site_code", F.lit(ALL_SITES)).alias("_scope"), "created_at")
    cuts = runs.groupBy("_scope").agg(F.array_sort(F.collect_set("created_at")).alias("cuts"))
    med = exact_median(_counts_as_of(clean, cuts, features), ["_scope", "_k", "feature"], "value", histogram=True)
    grid = runs.join(cuts, "_scope").select("run_id", "_scope", (F.array_position("cuts", F.col("created_at")) - 1).cast("int").alias("_k"),
                                            F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return grid.join(med, ["_scope", "_k", "feature"], "left").select(
        "run_id", "feature", F.coalesce("median", F.lit(0.0)).alias("median"))
