"""Rule checks on made-up events: each injected fault gives exactly its violation."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.operators import quality
from quayside.sources import tables

from events import event, parsed_frame

# A made-up, fully valid customs event; each fault below changes a copy of it.
CLEAN = dict(sequence_id=1, container_id="CONT_00001", event_type="CUSTOMS_SUBMITTED", event_category="CUSTOMS",
             event_time=dt.datetime(2026, 3, 3, 8, 0), container_type="40FT", shipping_line="ORCA_OCEAN",
             zone="CUSTOMS_AREA", weight=18250.75, port_name="Saltmere Harbour", planned_duration_hours=18,
             actual_duration_hours=24, delay_hours=6, system_pressure=30.0, status="DELAYED",
             failure_reason="DOCUMENT_VERIFICATION", is_delayed=True)

# fault -> (changed fields, expected (rule, field) rows)
FAULTS = {
    "clean": ({}, set()),
    "weight": ({"weight": 45000.0}, {("out_of_domain", "weight")}),
    "pressure_step": ({"system_pressure": 31.0}, {("out_of_domain", "system_pressure")}),
    "planned": ({"planned_duration_hours": 80, "actual_duration_hours": 86},
                {("out_of_domain", "planned_duration_hours")}),
    "extra_hours": ({"actual_duration_hours": 90, "delay_hours": 72}, {("out_of_domain", "actual_duration_hours")}),
    "reason": ({"failure_reason": "SYSTEM_ERROR"}, {("out_of_domain", "failure_reason")}),
    "category": ({"event_category": "OPERATIONS"}, {("inconsistent", "event_category")}),
    "delay": ({"delay_hours": 5}, {("inconsistent", "delay_hours")}),
    "flag": ({"is_delayed": False}, {("inconsistent", "is_delayed")}),
    "odd_status": ({"status": "delayed"}, {("out_of_domain", "status"), ("inconsistent", "is_delayed")}),
    "missing_zone": ({"zone": None}, {("missing", "zone")}),
    "unknown_stage": ({"event_type": "CUSTOMS_PAID"}, {("out_of_domain", "event_type")}),
    "missing_planned": ({"planned_duration_hours": None}, {("missing", "planned_duration_hours")}),
}


@pytest.fixture(scope="module")
def violations(spark, small_dir):
    rows = [event(msg_offset=i, **{**CLEAN, **changes}) for i, (changes, _) in enumerate(FAULTS.values())]
    rows.append(event(msg_offset=len(rows)))
    found = quality.validate_events(parsed_frame(spark, rows), tables.read_stage_model(spark, small_dir),
                                    tables.read_status_rules(spark, small_dir)).collect()
    by_offset = {}
    for r in found:
        by_offset.setdefault(r.msg_offset, set()).add((r.rule, r.field))
    return by_offset


@pytest.mark.parametrize("index,fault", list(enumerate(FAULTS)))
def test_each_fault_reported_once(violations, index, fault):
    assert violations.get(index, set()) == FAULTS[fault][1]


def test_unreadable_message_gets_one_row(violations):
    assert violations[len(FAULTS)] == {("unreadable", None)}


def test_movement_checks_on_odd_tables(spark, odd_dir):
    movements = tables.read_movements(spark, odd_dir)
    found = quality.validate_movements(movements, tables.read_stage_model(spark, odd_dir),
                                       tables.read_status_rules(spark, odd_dir))
    dup_ids = {r.movement_id for r in movements.groupBy("movement_id").count().where("count > 1").collect()}
    reported = {r.movement_id for r in found.where("rule = 'duplicate_load'").collect()}
    assert reported == dup_ids
    keys = [(r.movement_id, r.rule, r.field) for r in found.collect()]
    assert len(keys) == len(set(keys))
