"""Column-expression helpers (all JVM-side, codegen friendly)."""
from riskline.functions.parsing import clean_site, is_number_text, parse_number, parse_label
from riskline.functions.rounding import round_half_even, safe_ratio

__all__ = [
    "clean_site", "is_number_text", "parse_number", "parse_label",
    "round_half_even", "safe_ratio",
]
