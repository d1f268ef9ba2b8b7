"""The eight per-event features added to every parsed event.

Each feature is a Column expression over the event fields; ``enrich`` adds all
eight in one projection so Catalyst collapses them into a single codegen stage.
In CASE chains the first match wins and a NULL input falls through to the last
branch, so NULL delay or pressure takes the worst severity and pressure labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import model
from quayside.functions.rounding import r2


def operation_state(status: Column) -> Column:
    """NORMAL_FLOW, PORT_DELAY, OPERATION_FAILED, UNDER_REVIEW or UNKNOWN."""
    expr = F.when(status == model.SUCCESS, "NORMAL_FLOW")
    for st in (model.DELAYED, model.FAILED, model.HOLD):
        expr = expr.when(status == st, model.OPERATION_STATES[st])
    return expr.otherwise("UNKNOWN")


def delay_severity(delay_hours: Column) -> Column:
    """ON_TIME at 0 hours, LOW_DELAY up to 6, MEDIUM_DELAY up to 24, else CRITICAL_DELAY."""
    return (F.when(delay_hours == 0, "ON_TIME")
            .when(delay_hours <= 6, "LOW_DELAY")
            .when(delay_hours <= 24, "MEDIUM_DELAY")
            .otherwise("CRITICAL_DELAY"))


def pressure_level(system_pressure: Column) -> Column:
    """LOW below 30, MEDIUM below 70, else HIGH."""
    return (F.when(system_pressure < 30, "LOW")
            .when(system_pressure < 70, "MEDIUM")
            .otherwise("HIGH"))


def stage_efficiency_ratio(planned: Column, actual: Column) -> Column:
    """planned / actual hours rounded to 2 decimals; NULL when actual is 0 or NULL."""
    return r2(F.try_divide(planned.cast("double"), actual.cast("double")))


def is_bottleneck(delay_hours: Column, status: Column) -> Column:
    """delay over 24 hours or a HOLD, with SQL three-valued logic."""
    return (delay_hours > 24) | (status == model.HOLD)


def risk_score(delay_hours: Column, system_pressure: Column, status: Column) -> Column:
    """delay * 2 + pressure * 0.5, plus 50 for a failed stage, rounded."""
    failed_extra = F.when(status == model.FAILED, F.lit(50.0)).otherwise(F.lit(0.0))
    return r2(delay_hours.cast("double") * 2.0 + system_pressure * 0.5 + failed_extra)


def customs_risk(failure_reason: Column) -> Column:
    """HIGH for reasons that need customs attention, at any stage; else NORMAL."""
    return F.when(failure_reason.isin(*model.CUSTOMS_RISK_REASONS), "HIGH").otherwise("NORMAL")


def progress_pct(event_type: Column) -> Column:
    """Completion percentage of the stage; 0 for anything that is not a stage."""
    expr = None
    for stage, pct in model.STAGE_PROGRESS_PCT.items():
        expr = F.when(event_type == stage, F.lit(pct)) if expr is None else expr.when(event_type == stage, F.lit(pct))
    return expr.otherwise(F.lit(0))


def feature_columns() -> dict[str, Column]:
    """The eight features as named Column expressions over event fields."""
    return {
        "operation_state": operation_state(F.col("status")),
        "delay_severity": delay_severity(F.col("delay_hours")),
        "pressure_level": pressure_level(F.col("system_pressure")),
        "stage_efficiency_ratio": stage_efficiency_ratio(F.col("planned_duration_hours"),
                                                         F.col("actual_duration_hours")),
        "is_bottleneck": is_bottleneck(F.col("delay_hours"), F.col("status")),
        "risk_score": risk_score(F.col("delay_hours"), F.col("system_pressure"), F.col("status")),
        "customs_risk": customs_risk(F.col("failure_reason")),
        "progress_pct": progress_pct(F.col("event_type")),
    }


def enrich(events: DataFrame) -> DataFrame:
    """Add the eight features to parsed events (batch or streaming)."""
    return events.withColumns(feature_columns())
