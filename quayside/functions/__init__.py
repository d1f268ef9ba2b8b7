"""Column expressions: features, KPI scores, rounding and time helpers."""

from quayside.functions.features import enrich, feature_columns

__all__ = ["enrich", "feature_columns"]
