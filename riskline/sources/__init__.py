"""Table sources and sinks."""
from riskline.sources.tables import read_table

__all__ = ["read_table"]
