"""Per-event features and KPI formulas on hand-worked rows.

The eight rows cover every label, NULL inputs and the 23/40 rounding tie
(V7); V8 is what an unreadable message becomes.  Expected values were worked
out by hand from the formulas.
"""

from __future__ import annotations

import pytest

from quayside.functions.features import enrich
from quayside.operators import kpis

from events import event, parsed_frame

INPUTS = {
    # name: (event_type, status, failure_reason, planned, actual, delay, pressure)
    "V1": ("VESSEL_ARRIVED", "SUCCESS", "OPERATION_COMPLETED_SUCCESSFULLY", 2, 2, 0, 2.5),
    "V2": ("CUSTOMS_SUBMITTED", "DELAYED", "DOCUMENT_VERIFICATION", 18, 24, 6, 30.0),
    "V3": ("CUSTOMS_INSPECTED", "HOLD", "WAITING_MANUAL_REVIEW", 8, 32, 24, 70.0),
    "V4": ("CUSTOMS_CLEAR", "FAILED", "SYSTEM_ERROR", 4, 12, 8, 85.0),
    "V5": ("GATE_OUT", "DELAYED", "WEATHER_DELAY", 2, 50, 48, 100.0),
    "V6": ("YARD_ENTER", "DELAYED", "PORT_CONGESTION", 15, 40, 25, 10.0),
    "V7": ("CUSTOMS_SUBMITTED", "DELAYED", "CUSTOMS_QUEUE", 23, 40, 17, 72.5),
    "V8": (None, None, None, None, None, None, None),
}

EXPECTED = {
    "operation_state": ["NORMAL_FLOW", "PORT_DELAY", "UNDER_REVIEW", "OPERATION_FAILED", "PORT_DELAY", "PORT_DELAY", "PORT_DELAY", "UNKNOWN"],
    "delay_severity": ["ON_TIME", "LOW_DELAY", "MEDIUM_DELAY", "MEDIUM_DELAY", "CRITICAL_DELAY", "CRITICAL_DELAY", "MEDIUM_DELAY", "CRITICAL_DELAY"],
    "pressure_level": ["LOW", "MEDIUM", "HIGH", "HIGH", "HIGH", "LOW", "HIGH", "HIGH"],
    "stage_efficiency_ratio": [1.0, 0.75, 0.25, 0.33, 0.04, 0.38, 0.58, None],
    "is_bottleneck": [False, False, True, False, True, True, False, None],
    "risk_score": [1.25, 27.0, 83.0, 108.5, 146.0, 55.0, 70.25, None],
    "customs_risk": ["NORMAL", "HIGH", "HIGH", "NORMAL", "NORMAL", "NORMAL", "NORMAL", "NORMAL"],
    "progress_pct": [10, 55, 70, 85, 95, 40, 55, 0],
    "bottleneck_flag_local": [False, False, True, False, True, True, False, None],
    "bottleneck_score": [3.75, 60.0, 195.0, 147.5, 300.0, 107.5, 151.25, None],
    "zone_pressure_index": [0.0, 180.0, 1680.0, 680.0, 4800.0, 250.0, 1232.5, None],
    "zone_pressure_score": [3.75, 45.0, 105.0, 127.5, 150.0, 15.0, 108.75, None],
    "delay_congestion_score": [0, 12, 48, 16, 96, 50, 34, None],
    "zone_bottleneck_rate": [0, 0, 100, 0, 100, 100, 0, 0],
    "congestion_trend": ["LOW", "STABLE", "RISING", "SEVERE", "SEVERE", "LOW", "RISING", "SEVERE"],
    "operational_heat_score": [3.75, 57.0, 203.0, 143.5, 296.0, 115.0, 142.75, None],
    "executive_risk_index": [1.63, 35.1, 107.9, 91.05, 189.8, 71.5, 91.33, None],
    "port_health_score": [99.25, 82.0, 43.0, 62.5, 0.0, 59.5, 52.75, 100.0],
    "stability_index": [100.0, 69.0, 1.0, 25.0, -44.0, 13.0, 41.0, None],
    "executive_alert_level": ["LOW", "LOW", "MEDIUM", "CRITICAL", "CRITICAL", "HIGH", "MEDIUM", "LOW"],
    "priority_queue": ["P4", "P2", "P2", "P1", "P1", "P4", "P3", "P4"],
    "executive_summary": ["HEALTHY_OPERATION", "HEALTHY_OPERATION", "AT_RISK", "AT_RISK", "CRITICAL_OPERATION", "WATCHLIST", "AT_RISK", "HEALTHY_OPERATION"],
}

# Customs rows: V2, V3, V4 and V7 (names starting with CUSTOMS).
EXPECTED_CUSTOMS = {
    "customs_delay_flag": [True, True, True, True],
    "inspection_pressure": [37.5, 87.5, 106.25, 90.63],
    "manual_review_flag": [False, True, False, False],
    "customs_risk_tier": ["LOW", "HIGH", "HIGH", "MEDIUM"],
    "clearance_efficiency_score": [75.0, 25.0, 33.0, 58.0],
    "high_risk_cargo": [True, True, False, False],
}


@pytest.fixture(scope="module")
def enriched(spark):
    rows = []
    for i, (name, (stage, status, reason, planned, actual, delay, pressure)) in enumerate(INPUTS.items()):
        rows.append(event(msg_offset=i, sequence_id=i + 1, container_id=f"CONT_{i:05d}", event_type=stage,
                          status=status, failure_reason=reason, planned_duration_hours=planned,
                          actual_duration_hours=actual, delay_hours=delay, system_pressure=pressure))
    return enrich(parsed_frame(spark, rows))


def _column(df, name):
    return [r[0] for r in df.orderBy("sequence_id").select(name).collect()]


def _all_kpis(enriched):
    return (enriched.select("sequence_id", *[c for c in enriched.columns if c not in ("sequence_id",)])
            .join(kpis.bottleneck_kpis(enriched).drop("container_id", "zone", "delay_hours", "system_pressure",
                                                      "kpi_category"), "sequence_id")
            .join(kpis.congestion_kpis(enriched).drop("container_id", "zone", "delay_hours", "system_pressure",
                                                      "kpi_category"), "sequence_id")
            .join(kpis.executive_kpis(enriched).drop("container_id", "zone", "kpi_category"), "sequence_id"))


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_golden_values(enriched, column):
    assert _column(_all_kpis(enriched), column) == EXPECTED[column]


@pytest.mark.parametrize("column", sorted(EXPECTED_CUSTOMS))
def test_golden_customs_values(enriched, column):
    customs = kpis.customs_kpis(enriched)
    assert _column(customs, column) == EXPECTED_CUSTOMS[column]


def test_customs_filter_uses_stage_name_only(spark):
    # Made-up rows: a customs category on a yard stage, and a lower-case customs stage.
    rows = [event(sequence_id=1, event_type="YARD_ENTER", event_category="CUSTOMS"),
            event(sequence_id=2, event_type="customs_clear"),
            event(sequence_id=3, event_type="CUSTOMS_CLEAR", event_category="OPERATIONS")]
    out = kpis.customs_kpis(enrich(parsed_frame(spark, rows)))
    assert [r.sequence_id for r in out.collect()] == [3]


def test_thresholds_on_both_sides(spark):
    rows = [event(sequence_id=i + 1, delay_hours=d, system_pressure=p, status=s)
            for i, (d, p, s) in enumerate([(-1, 29.99, "SUCCESS"), (6, 30.0, "SUCCESS"), (7, 69.99, "SUCCESS"),
                                           (24, 70.0, "HOLD"), (25, 85.0, "success"), (36, 85.01, "DELAYED ")])]
    df = enrich(parsed_frame(spark, rows)).orderBy("sequence_id")
    got = [(r.delay_severity, r.pressure_level, r.operation_state) for r in df.collect()]
    assert got == [("LOW_DELAY", "LOW", "NORMAL_FLOW"), ("LOW_DELAY", "MEDIUM", "NORMAL_FLOW"),
                   ("MEDIUM_DELAY", "MEDIUM", "NORMAL_FLOW"), ("MEDIUM_DELAY", "HIGH", "UNDER_REVIEW"),
                   ("CRITICAL_DELAY", "HIGH", "UNKNOWN"), ("CRITICAL_DELAY", "HIGH", "UNKNOWN")]
    execs = kpis.executive_kpis(enrich(parsed_frame(spark, rows))).orderBy("sequence_id").collect()
    assert [r.executive_alert_level for r in execs] == ["LOW", "LOW", "LOW", "MEDIUM", "HIGH", "CRITICAL"]


def test_zero_actual_hours_gives_null_ratio(spark):
    df = enrich(parsed_frame(spark, [event(planned_duration_hours=4, actual_duration_hours=0)]))
    assert df.first().stage_efficiency_ratio is None


def test_health_score_stays_within_bounds(spark):
    rows = [event(sequence_id=i, delay_hours=d, system_pressure=p)
            for i, (d, p) in enumerate([(0, 0.0), (0, 2.5), (200, 100.0), (-50, 2.5), (None, 50.0), (3, None)])]
    scores = [r.port_health_score for r in kpis.executive_kpis(enrich(parsed_frame(spark, rows))).collect()]
    assert all(0.0 <= s <= 100.0 for s in scores)
    assert scores[-2:] == [100.0, 100.0]
