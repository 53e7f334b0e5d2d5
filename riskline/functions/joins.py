"""Join helpers."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (the all-sites scope is a null site).

    Output has the key columns once (from the left side, or the right for
    right-only rows of outer joins) followed by the other columns of both sides.
    """
    if not keys:
        return left.crossJoin(right)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    from pyspark.sql import functions as F
    key_cols = [F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) if how in ("outer", "full", "right")
                else left[k] for k in keys]
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *others)
