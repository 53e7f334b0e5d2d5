"""Rounding and safe division for reported metrics."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c, places: int = 4) -> Column:
    """Round to ``places`` decimals, ties to even: ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num, den) -> Column:
    """``num / den`` as double, 0.0 when the denominator is zero."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
