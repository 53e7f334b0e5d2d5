"""Running totals that stay distributed when one group is huge."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.joins import join_null_safe


def running_totals(df: DataFrame, keys: list[str], part: Column, order: list, sums: dict[str, str]) -> DataFrame:
    """Add, for each ``name: column`` of ``sums``, the sum of the column over its group up to this row.

    ``order`` sorts the rows of a group, without ties, and ``part`` is a value that
    never falls along it.  Rows are sorted within a part only; the sums before each
    part come from the small table of (group, part), so a group of any size is
    spread over as many tasks as it has parts.  ``all_<name>`` is the group's sum.
    """
    rows = df.withColumn("_part", part)
    per_part = rows.groupBy(*keys, "_part").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select(*keys, "_part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums],
                               *[F.sum(n).over(group).alias(f"all_{n}") for n in sums])
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = join_null_safe(rows, per_part, [*keys, "_part"])
    return joined.withColumns({n: F.col(f"_before_{n}") + F.sum(c).over(within) for n, c in sums.items()}) \
        .drop("_part", *[f"_before_{n}" for n in sums])
