"""Folds whose held-out margins calibrate the RBF-kernel SVM (Platt, 1999)."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.running import running_totals


def with_folds(train: DataFrame, folds: int, seed: int, keys: list[str] | None = None, name: str = "_fold") -> DataFrame:
    """Add the fold ``name``: each group of ``keys``, by default each class, is dealt out in a seeded random order.

    So with two rows of a class, the rows outside any fold still hold both classes.
    """
    rows = train.withColumns({"_h": F.xxhash64(F.lit(seed), "record_id"), "_one": F.lit(1)})
    dealt = running_totals(rows, keys or ["label"], F.shiftright("_h", 48), ["_h", "record_id"], {"_at": "_one"})
    return dealt.withColumn(name, F.pmod("_at", F.lit(folds)))
