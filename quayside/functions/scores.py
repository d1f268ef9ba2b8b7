"""Per-event KPI formulas: bottleneck, customs, congestion and executive.

Later formulas consume already rounded values (the efficiency ratio and the
risk score), exactly as the features are stored.  Delay hours are widened to
double before multiplying so large values cannot overflow 32-bit arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside import model
from quayside.functions.rounding import r2


def _d(delay_hours: Column) -> Column:
    return delay_hours.cast("double")


# Bottleneck intelligence

def bottleneck_flag_local(delay_hours: Column, operation_state: Column) -> Column:
    """Delay over 24 hours or under manual review; three-valued."""
    return (delay_hours > 24) | (operation_state == "UNDER_REVIEW")


def bottleneck_score(delay_hours: Column, system_pressure: Column, flag: Column) -> Column:
    """delay * 2.5 + pressure * 1.5, plus 30 when the local flag is set."""
    extra = F.when(flag, F.lit(30.0)).otherwise(F.lit(0.0))
    return r2(_d(delay_hours) * 2.5 + system_pressure * 1.5 + extra)


def zone_pressure_index(system_pressure: Column, delay_hours: Column) -> Column:
    """pressure * delay hours, rounded."""
    return r2(system_pressure * _d(delay_hours))


# Customs intelligence

def is_customs_event(event_type: Column) -> Column:
    """Customs stages are those whose name starts with CUSTOMS."""
    return event_type.startswith("CUSTOMS")


def customs_delay_flag(delay_hours: Column) -> Column:
    return F.coalesce(delay_hours > 0, F.lit(False))


def inspection_pressure(system_pressure: Column) -> Column:
    return r2(system_pressure * 1.25)


def manual_review_flag(status: Column, failure_reason: Column) -> Column:
    return F.coalesce((status == model.HOLD) | (failure_reason == model.MANUAL_REVIEW_REASON), F.lit(False))


def customs_risk_tier(risk_score: Column) -> Column:
    return F.when(risk_score >= 80, "HIGH").when(risk_score >= 40, "MEDIUM").otherwise("LOW")


def clearance_efficiency_score(ratio: Column) -> Column:
    return r2(ratio * 100.0)


def high_risk_cargo(delay_hours: Column, review_flag: Column, customs_risk: Column) -> Column:
    return F.coalesce((delay_hours > 24) | review_flag | (customs_risk == "HIGH"), F.lit(False))


# Congestion intelligence

def zone_pressure_score(system_pressure: Column) -> Column:
    return r2(system_pressure * 1.5)


def delay_congestion_score(delay_hours: Column) -> Column:
    """delay * 2 as an integer; NULL if it would not fit in 32 bits."""
    return F.try_multiply(delay_hours, F.lit(2))


def zone_bottleneck_rate(is_bottleneck: Column) -> Column:
    return F.when(is_bottleneck, F.lit(100)).otherwise(F.lit(0))


def congestion_trend(system_pressure: Column) -> Column:
    return (F.when(system_pressure < 30, "LOW")
            .when(system_pressure < 60, "STABLE")
            .when(system_pressure < 85, "RISING")
            .otherwise("SEVERE"))


def operational_heat_score(delay_hours: Column, system_pressure: Column, is_bottleneck: Column) -> Column:
    extra = F.when(is_bottleneck, F.lit(50.0)).otherwise(F.lit(0.0))
    return r2(_d(delay_hours) * 2.0 + system_pressure * 1.5 + extra)


# Executive platform

def executive_risk_index(delay_hours: Column, system_pressure: Column, risk_score: Column) -> Column:
    return r2(_d(delay_hours) * 2.0 + system_pressure * 0.5 + risk_score * 0.3)


def port_health_score(delay_hours: Column, system_pressure: Column) -> Column:
    """100 - delay * 1.5 - pressure * 0.3, clamped to [0, 100]; 100 when unknown.

    ``least`` and ``greatest`` skip NULLs, so a NULL score becomes 100.
    """
    raw = r2(F.lit(100.0) - _d(delay_hours) * 1.5 - system_pressure * 0.3)
    return F.greatest(F.lit(0.0), F.least(raw, F.lit(100.0)))


def stability_index(ratio: Column, delay_hours: Column) -> Column:
    return r2(ratio * 100.0 - _d(delay_hours))


def executive_alert_level(delay_hours: Column, system_pressure: Column, risk_score: Column) -> Column:
    critical = (delay_hours > 36) | (system_pressure > 85) | (risk_score > 100)
    return (F.when(critical, "CRITICAL")
            .when(delay_hours > 24, "HIGH")
            .when(delay_hours > 8, "MEDIUM")
            .otherwise("LOW"))


def priority_queue(risk_score: Column, customs_risk: Column, system_pressure: Column) -> Column:
    return (F.when(risk_score > 100, "P1")
            .when(customs_risk == "HIGH", "P2")
            .when(system_pressure > 70, "P3")
            .otherwise("P4"))


def executive_summary(index: Column) -> Column:
    return (F.when(index >= 120, "CRITICAL_OPERATION")
            .when(index >= 80, "AT_RISK")
            .when(index >= 40, "WATCHLIST")
            .otherwise("HEALTHY_OPERATION"))
