"""Rounding rules used by the KPIs.

Per-event scores round half away from zero at two decimals of the double's
shortest decimal form, which is what Spark's ``round`` does for doubles
(23/40 = 0.575 rounds to 0.58).

Means over groups are rounded from exact integer sums: a sum of integers (or
of integer hundredths) divided by a count is rounded with integer arithmetic,
so the result never depends on the order in which a floating-point sum was
accumulated across partitions.  The helpers below take column names because
SQL's integral ``div`` has no Column method.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(col: Column) -> Column:
    """Round half away from zero at 2 decimals (Spark's double rounding)."""
    return F.round(col, 2)


def hundredths(ratio: Column) -> Column:
    """A value already rounded to 2 decimals, as an exact count of hundredths."""
    return F.round(ratio * F.lit(100.0)).cast("long")


def _half_away_2dp(num_sql: str, den_sql: str) -> Column:
    """(num / den) rounded half away from zero, as hundredths / 100.

    ``num_sql`` is already scaled so that num / den is in hundredths; both are
    integral, den > 0.  ``div`` is exact integer division.
    """
    return F.expr(
        f"CASE WHEN ({den_sql}) > 0 THEN "
        f"CAST(signum({num_sql}) * ((abs({num_sql}) * 2 + ({den_sql})) div (({den_sql}) * 2)) AS DOUBLE)"
        f" / 100.0 END"
    )


def mean_2dp(sum_col: str, count_col: str) -> Column:
    """Exact mean of whole numbers, rounded half away from zero at 2 decimals."""
    return _half_away_2dp(f"CAST({sum_col} AS BIGINT) * 100", f"CAST({count_col} AS BIGINT)")


def mean_of_hundredths_2dp(sum_col: str, count_col: str) -> Column:
    """Exact mean of values held as integer hundredths, rounded to 2 decimals."""
    return _half_away_2dp(f"CAST({sum_col} AS BIGINT)", f"CAST({count_col} AS BIGINT)")


def pct_2dp(part_col: str, whole_col: str) -> Column:
    """part * 100 / whole, rounded half away from zero at 2 decimals."""
    return _half_away_2dp(f"CAST({part_col} AS BIGINT) * 10000", f"CAST({whole_col} AS BIGINT)")
