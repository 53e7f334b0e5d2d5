"""Exact medians that stay distributed when one group is huge.

A built-in exact ``median`` keeps every distinct value of a group in one
aggregation buffer, so a hot group (one site holding a large share of rows)
lands in a single task.  ``exact_median`` instead:

1. collapses the input to a histogram of (group, value, count) with map-side
   partial aggregation;
2. cuts each group's distinct values into about ``buckets`` ranges with
   ``percentile_approx`` (a mergeable sketch) and counts rows per range;
3. locates the one or two ranges holding the middle ranks from running totals
   over that small (group, range) table;
4. ranks exactly only the rows of those ranges.

Only step 4 sorts, and it touches about ``1/buckets`` of a group's distinct
values.  The histogram is checkpointed, so that the rows are read once, and so are
the range cuts, so that every later step sees the same ones.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.joins import join_null_safe
from riskline.plans.storage import shared_root


def _checkpointed(df: DataFrame) -> DataFrame:
    """Fix the rows in shared storage: every later step must see the same ones."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def value_histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys..., _v, _c): count of each distinct non-null value per group."""
    return (df.select(*keys, F.col(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull())
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 buckets: int = 128, histogram: bool = False) -> DataFrame:
    """One row per group of ``keys`` with the exact median of non-null ``value``.

    An even count averages the two middle values.  Groups with no non-null
    value give no row.  Also returns ``present``, the non-null count.
    """
    hist = _checkpointed(df if histogram else value_histogram(df, keys, value))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = _checkpointed(
        hist.groupBy(*keys).agg(
            F.percentile_approx("_v", probs, 10 * buckets).alias("_cuts"),
            F.sum("_c").alias("_n"))
    )
    binned = join_null_safe(hist, cuts, keys).withColumn(
        "_b", F.size(F.filter("_cuts", lambda s: s < F.col("_v"))))
    per_bin = binned.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bin = (per_bin.withColumn("_end", F.sum("_bc").over(w))
               .withColumn("_start", F.col("_end") - F.col("_bc"))
               .withColumn("_k1", F.floor((F.col("_n") + 1) / 2))
               .withColumn("_k2", F.floor(F.col("_n") / 2) + 1)
               .where(((F.col("_k1") > F.col("_start")) & (F.col("_k1") <= F.col("_end")))
                      | ((F.col("_k2") > F.col("_start")) & (F.col("_k2") <= F.col("_end"))))
               .select(*keys, "_b", "_start", "_n", "_k1", "_k2"))
    target = join_null_safe(binned.select(*keys, "_b", "_v", "_c"), per_bin, keys + ["_b"])
    wv = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (target.withColumn("_hi", F.col("_start") + F.sum("_c").over(wv))
              .withColumn("_lo", F.col("_hi") - F.col("_c")))
    hit1 = (F.col("_k1") > F.col("_lo")) & (F.col("_k1") <= F.col("_hi"))
    hit2 = (F.col("_k2") > F.col("_lo")) & (F.col("_k2") <= F.col("_hi"))
    res = ranked.groupBy(*keys).agg(
        F.max(F.when(hit1, F.col("_v"))).alias("_m1"),
        F.max(F.when(hit2, F.col("_v"))).alias("_m2"),
        F.first("_n").alias("present"))
    return res.select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias(out), "present")
