"""Reports on six made-up events, with every row worked out by hand.

Container A arrives, waits in customs and is delivered; B is held in customs; one
message can't be read.
"""

from __future__ import annotations

import datetime as dt

import pytest

from quayside import model
from quayside.functions.features import enrich
from quayside.operators import kpis, lifecycle, movements, quality, reports, tower
from quayside.sources.messages import is_readable

from events import event, parsed_frame
from frames import assert_same_rows, spark_rows

DAY, NEXT = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def at(hour, minute=0, day=DAY):
    return dt.datetime.combine(day, dt.time(hour, minute))


FIELDS = ("container_id", "event_type", "event_time", "zone", "shipping_line", "planned_duration_hours", "actual_duration_hours",
          "delay_hours", "system_pressure", "status", "failure_reason")
EVENTS = [
    ("A", "VESSEL_ARRIVED", at(8), "BERTH_A", "L1", 2, 2, 0, 40.0, "SUCCESS", "FINE"),
    ("A", "CUSTOMS_SUBMITTED", at(12), "YARD_1", "L1", 10, 40, 30, 80.0, "DELAYED", "DOCUMENT_VERIFICATION"),
    ("B", "CUSTOMS_INSPECTED", at(12, 30), "YARD_1", "L2", 4, 4, 0, 80.0, "HOLD", "WAITING_MANUAL_REVIEW"),
    ("A", "CUSTOMS_CLEAR", at(0, day=NEXT), "YARD_1", "L1", 4, 5, 1, 20.0, "FAILED", "CUSTOMS_REJECTED"),
    ("A", "DELIVERED", at(6, day=NEXT), None, "L1", 1, 1, 0, None, "SUCCESS", "FINE"),
    (None,) * len(FIELDS)]
RECEIVED = [at(8), at(12, 10), at(12, 30), at(0, day=NEXT), at(6, day=NEXT), at(7, day=NEXT)]


@pytest.fixture(scope="module")
def parsed(spark):
    return parsed_frame(spark, [event(msg_offset=i, msg_timestamp=r, **dict(zip(FIELDS, e))) for i, (e, r) in enumerate(zip(EVENTS, RECEIVED))])


@pytest.fixture(scope="module")
def stages(spark):
    """Every stage takes one to five planned hours and is delayed one time in five."""
    return spark.createDataFrame([(s, i, 1, 5, 0.2, s == "DELIVERED") for i, s in enumerate(model.STAGES)], model.STAGE_MODEL_SCHEMA)


WORKED = {
    "daily_port_summary": (lambda p, s: reports.daily_port_summary(enrich(p)), [
        (DAY, 3, 2, 0, 1, 0, 2, 10.0, 200 / 3), (NEXT, 2, 1, 1, 0, 1, 0, 0.5, 20.0)]),
    "customs_risk_summary": (lambda p, s: reports.customs_risk_summary(enrich(p)), [(DAY, 2, 2, 1, 1, 2, 100.0), (NEXT, 1, 1, 0, 1, 1, 25.0)]),
    "executive_alert_summary": (lambda p, s: reports.executive_alert_summary(enrich(p)), [
        (DAY, "LOW", 2, 2, 0), (DAY, "HIGH", 1, 1, 0), (NEXT, "LOW", 2, 1, 0)]),
    "bottleneck_hotspots": (lambda p, s: reports.bottleneck_hotspots(enrich(p)), [
        ("BERTH_A", "VESSEL_ARRIVED", 1, 0, 0.0, 60.0), ("YARD_1", "CUSTOMS_SUBMITTED", 1, 1, 100.0, 225.0),
        ("YARD_1", "CUSTOMS_INSPECTED", 1, 1, 100.0, 150.0), ("YARD_1", "CUSTOMS_CLEAR", 1, 0, 0.0, 32.5)]),
    "shipping_line_performance": (lambda p, s: reports.shipping_line_performance(enrich(p)), [
        ("L1", 4, 1, 1, 1, 25.0, 7.75, 182 / 3), ("L2", 1, 1, 0, 0, 0.0, 0.0, 40.0)]),
    "failure_reason_breakdown": (lambda p, s: reports.failure_reason_breakdown(p, is_readable()), [
        ("SUCCESS", "FINE", 2, 1, at(8), at(6, day=NEXT)), ("DELAYED", "DOCUMENT_VERIFICATION", 1, 1, at(12), at(12)),
        ("HOLD", "WAITING_MANUAL_REVIEW", 1, 1, at(12, 30), at(12, 30)), ("FAILED", "CUSTOMS_REJECTED", 1, 1, at(0, day=NEXT), at(0, day=NEXT))]),
    "zone_daily_congestion": (lambda p, s: reports.zone_daily_congestion(enrich(p)), [
        (DAY, "BERTH_A", 1, 0, 60.0, 40.0), (DAY, "YARD_1", 2, 2, 200.0, 80.0), (NEXT, "YARD_1", 1, 0, 32.0, 20.0)]),
    "port_pressure_by_hour": (lambda p, s: reports.port_pressure_by_hour(p), [
        (at(8), 1, 40.0, 40.0, 0, 0), (at(12), 2, 80.0, 80.0, 2, 1), (at(0, day=NEXT), 1, 20.0, 20.0, 0, 0), (at(6, day=NEXT), 1, None, None, 0, 0)]),
    "stage_duration_stats": (lambda p, s: reports.stage_duration_stats(enrich(p), s), [
        ("VESSEL_ARRIVED", 1, 2.0, 2.0, 0.0, 1.0, 0), ("CUSTOMS_SUBMITTED", 1, 10.0, 40.0, 30.0, 0.25, 1),
        ("CUSTOMS_INSPECTED", 1, 4.0, 4.0, 0.0, 1.0, 0), ("CUSTOMS_CLEAR", 1, 4.0, 5.0, 1.0, 0.8, 0), ("DELIVERED", 1, 1.0, 1.0, 0.0, 1.0, 0)]),
    "observed_delay_rates": (lambda p, s: reports.observed_delay_rates(lifecycle.with_delay_probability(enrich(p), s)), [
        ("VESSEL_ARRIVED", "MEDIUM", 1, 0.0, 0.0, 0.0, 0.32), ("CUSTOMS_SUBMITTED", "HIGH", 1, 1.0, 0.0, 0.0, 0.44),
        ("CUSTOMS_INSPECTED", "HIGH", 1, 0.0, 0.0, 1.0, 0.44), ("CUSTOMS_CLEAR", "LOW", 1, 0.0, 1.0, 0.0, 0.26)]),
    "zone_dwell_hours": (lambda p, s: reports.zone_dwell_hours(p), [
        ("A", "BERTH_A", at(8), at(8), 1, 0.0), ("A", "YARD_1", at(12), at(0, day=NEXT), 2, 12.0), ("B", "YARD_1", at(12, 30), at(12, 30), 1, 0.0)]),
    "customs_inspection_rate": (lambda p, s: reports.customs_inspection_rate(p), [(DAY, "L1", 1, 0, 0.0)]),
    "line_delivery_sla": (lambda p, s: reports.line_delivery_sla(p, 21.0), [("L1", 1, 1, 0, 0.0, 22.0)]),
    "stalled_containers": (lambda p, s: lifecycle.stalled_containers(p, s, 17.5), [
        ("B", "CUSTOMS_INSPECTED", at(12, 30), 17.5, "CUSTOMS_CLEAR")]),
    "container_journey_summary": (lambda p, s: lifecycle.container_journey_summary(p, s), [
        ("A", at(8), at(6, day=NEXT), 4, 4, True, 31, 22.0), ("B", at(12, 30), at(12, 30), 1, 1, False, 0, 0.0)]),
    "top_delayed_containers": (lambda p, s: lifecycle.top_delayed_containers(lifecycle.container_journey_summary(p, s), 1), [(1, "A", 31, 4, 4, True)]),
    "customs_clearance_times": (lambda p, s: lifecycle.customs_clearance_times(p), [("A", at(12), at(0, day=NEXT), 12.0, False, 31)]),
    "delay_probability": (lambda p, s: lifecycle.delay_probability(p, s), [
        (0, 0, "VESSEL_ARRIVED", 40.0, 0.2, 0.32, 0.32), (0, 1, "CUSTOMS_SUBMITTED", 80.0, 0.2, 0.44, 0.44),
        (0, 2, "CUSTOMS_INSPECTED", 80.0, 0.2, 0.44, 0.44), (0, 3, "CUSTOMS_CLEAR", 20.0, 0.2, 0.26, 0.26), (0, 4, "DELIVERED", None, 0.2, None, None)]),
    "window_deltas": (lambda p, s: tower.window_deltas(p, 2), [(0, 1, -1, False, None, 50.0, None, None)]),
    "latest_movements": (lambda p, s: tower.latest_movements(p, 2).select("rank", "msg_offset", "event_type"), [(1, 4, "DELIVERED"), (2, 3, "CUSTOMS_CLEAR")]),
    "events_by_stage": (lambda p, s: tower.events_by_stage(p), [(e[1], 1) for e in EVENTS[:5]]),
    "priority_worklist": (lambda p, s: kpis.priority_worklist(enrich(p), 2).drop("sequence_id"), [
        (1, 0, 1, "A", "YARD_1", "CUSTOMS_SUBMITTED", 130.0, "HIGH", "P2"), (2, 0, 2, "B", "YARD_1", "CUSTOMS_INSPECTED", 52.0, "LOW", "P2")]),
    "late_arrivals": (lambda p, s: quality.late_arrivals(p), [(0, 1, "A", "CUSTOMS_SUBMITTED", at(12), at(12, 10), 600.0)]),
}


@pytest.mark.parametrize("name", WORKED)
def test_report(parsed, stages, name):
    report, expected = WORKED[name]
    cols, got = spark_rows(report(parsed, stages))
    assert_same_rows(got, expected, cols)


def test_copies_of_messages(spark):
    rows = [(b"A", b"one", "t", 0, 5, at(9), 0), (b"B", b"one", "t", 1, 3, at(8), 0), (b"A", b"two", "t", 0, 6, at(9), 0), (b"A", b"", "t", 0, 7, at(9), 0),
            (b"A", None, "t", 0, 8, at(9), 0)]
    cols, got = spark_rows(quality.deduplicate_messages(spark.createDataFrame(rows, model.ENVELOPE_SCHEMA)))
    assert_same_rows(got, [(b"one", b"B", 2, 1, 3, at(8), at(9)), (b"two", b"A", 1, 0, 6, at(9), at(9))], cols)


def test_movement_export(spark):
    def movement(**fields):
        return tuple(fields.get(f.name) for f in model.MOVEMENT_SCHEMA)
    first, second = (f"tos_export/2026-03-0{d}/part-0.csv" for d in (2, 4))
    table = spark.createDataFrame([
        movement(movement_id=1, stage="CUSTOMS_CLEAR", status="DELAYED", planned_duration_hours=2, actual_duration_hours=7, source_file=first, movement_time=at(8), unit_number="U"),
        movement(movement_id=1, stage="CUSTOMS_CLEAR", status="DELAYED", planned_duration_hours=2, actual_duration_hours=7, source_file=first, movement_time=at(8), unit_number="U"),
        movement(movement_id=2, stage="GATE_OUT", status="SUCCESS", actual_duration_hours=3, source_file=second, movement_time=at(9))], model.MOVEMENT_SCHEMA)
    cols, got = spark_rows(movements.derive_event_fields(table))
    assert_same_rows(got, [(1, "CUSTOMS_CLEAR", "DELAYED", 2, 7, "CUSTOMS", 5, True)] * 2 + [(2, "GATE_OUT", "SUCCESS", None, 3, "OPERATIONS", None, False)], cols)
    cols, got = spark_rows(quality.movement_file_audit(table))
    assert_same_rows(got, [(first, DAY, 2, 1, 1, 0, 0, at(8), at(8)), (second, dt.date(2026, 3, 4), 1, 1, 0, 1, 1, at(9), at(9))], cols)
