"""Lifecycle operators: injected faults, bucket boundaries and global orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside import model
from quayside.operators import lifecycle
from quayside.operators.ordering import global_position
from quayside.sources import tables

from events import event, parsed_frame

T0 = dt.datetime(2026, 3, 2, 0, 0)


def _journey(cid, stages, start, attrs=None, offset=0, hours=3):
    """Made-up events of one container through the given stages, ``hours`` apart."""
    attrs = attrs or {}
    rows = []
    for i, stage in enumerate(stages):
        a = {"container_type": "20FT", "shipping_line": "ORCA_OCEAN", "zone": "YARD_1", "weight": 12000.0}
        a.update(attrs.get(i, {}))
        rows.append(event(msg_offset=offset + i, msg_timestamp=start + dt.timedelta(hours=hours * i, seconds=5),
                          container_id=cid, event_type=stage, event_time=start + dt.timedelta(hours=hours * i),
                          actual_duration_hours=2, **a))
    return rows


@pytest.fixture(scope="module")
def stage_model(spark, small_dir):
    return tables.read_stage_model(spark, small_dir)


def test_audit_finds_each_injected_fault(spark, stage_model):
    s = model.STAGES
    rows = (_journey("CONT_00001", s, T0, offset=0)                                   # clean
            + _journey("CONT_00002", s[:3] + s[4:], T0, offset=100)                     # stage removed
            + _journey("CONT_00003", s[:4] + [s[3]] + s[4:], T0, offset=200)            # stage repeated
            + _journey("CONT_00004", [s[1]] + s[2:], T0, offset=300)                    # wrong first stage
            + _journey("CONT_00005", s[:5], T0, attrs={3: {"zone": "BERTH_A"}}, offset=400)   # zone changed
            + _journey("CONT_00006", s + [s[6]], T0, offset=500)                        # event after delivery
            + _journey("CONT_00007", [s[0], s[2], s[1]], T0, offset=600))               # times out of order
    found = {(r.container_id, r.rule) for r in
             lifecycle.audit_lifecycle(parsed_frame(spark, rows), stage_model, 16).collect()}
    assert ("CONT_00001", "skipped_stage") not in found and not any(c == "CONT_00001" for c, _ in found)
    assert ("CONT_00002", "skipped_stage") in found
    assert ("CONT_00003", "repeated_stage") in found
    assert ("CONT_00004", "wrong_first_stage") in found
    assert ("CONT_00005", "attribute_changed") in found
    assert ("CONT_00006", "after_delivery") in found and ("CONT_00006", "stage_reversed") in found
    assert ("CONT_00007", "stage_reversed") in found


@pytest.mark.parametrize("buckets", [1, 3, 40])
def test_timeline_is_independent_of_bucket_count(spark, buckets):
    rows = []
    for c in range(4):
        rows += _journey(f"CONT_{c:05d}", model.STAGES, T0 + dt.timedelta(minutes=37 * c), offset=100 * c,
                         hours=1 + c)
    # A retried copy with the same event time as its original.
    rows.append(dict(rows[3], msg_offset=999, msg_timestamp=rows[3]["msg_timestamp"] + dt.timedelta(seconds=1)))
    df = parsed_frame(spark, rows)
    got = {(r.msg_offset,): (r.previous_event_time, r.expected_time, r.slack_hours)
           for r in lifecycle.stage_timeline(df, buckets).collect()}
    w = Window.partitionBy("container_id").orderBy("event_time", "msg_timestamp", "msg_partition", "msg_offset")
    brute = df.withColumn("p", F.lag("event_time").over(w)).collect()
    for r in brute:
        prev, exp, slack = got[(r.msg_offset,)]
        assert prev == r.p
        if r.p is None:
            assert exp is None and slack is None
        else:
            assert exp == r.p + dt.timedelta(hours=r.actual_duration_hours)
            assert slack == pytest.approx((r.event_time - exp).total_seconds() / 3600.0)


def test_port_pressure_counts_ties_and_caps(spark):
    rows = [event(msg_offset=i, container_id=f"CONT_{i:05d}",
                  event_time=T0 + dt.timedelta(minutes=30 * (i // 2))) for i in range(90)]
    got = {r.container_id: (r.containers_so_far, r.port_pressure)
           for r in lifecycle.port_pressure(parsed_frame(spark, rows)).collect()}
    assert got["CONT_00000"] == (2, 5.0) and got["CONT_00001"] == (2, 5.0)
    assert got["CONT_00041"] == (42, 100.0)
    assert max(p for _, p in got.values()) == 100.0


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    got = global_position(df, F.floor(F.col("k") / 333), [F.col("k"), F.col("id")], "pos")
    brute = df.withColumn("pos", F.row_number().over(Window.orderBy("k", "id")))
    assert sorted(got.select("id", "pos").collect()) == sorted(brute.select("id", "pos").collect())


def test_next_stage_after_delivery_is_null(spark, stage_model):
    rows = _journey("CONT_00001", model.STAGES, T0) + _journey("CONT_00002", model.STAGES[:2], T0, offset=50)
    state = lifecycle.container_state(parsed_frame(spark, rows), stage_model)
    got = {r.container_id: (r.step, r.next_stage) for r in lifecycle.next_stage(state, stage_model).collect()}
    assert got == {"CONT_00001": (8, None), "CONT_00002": (2, "YARD_ENTER")}


def test_state_attributes_come_from_latest_row(spark, stage_model):
    rows = _journey("CONT_00001", model.STAGES[:3], T0, attrs={2: {"zone": "BERTH_B", "weight": None}})
    rows.append(event(msg_offset=77, container_id="CONT_00001", event_type="GATE_OUT", event_time=None,
                      zone="YARD_2"))
    r = lifecycle.container_state(parsed_frame(spark, rows), stage_model).first()
    assert (r.step, r.zone, r.weight, r.completed) == (7, "BERTH_B", None, False)


def test_dense_container_hour_is_split_and_exact(spark):
    # Made-up events: one container holds a third of all rows, all inside one hour.
    rows = []
    for i in range(1200):
        rows.append(event(msg_offset=i, msg_timestamp=T0, container_id="CONT_00001", event_type="YARD_ENTER",
                          event_time=T0 + dt.timedelta(seconds=i % 3000), actual_duration_hours=1))
    for i in range(2400):
        rows.append(event(msg_offset=10_000 + i, msg_timestamp=T0, container_id=f"CONT_{2 + i // 8:05d}",
                          event_type="YARD_ENTER", event_time=T0 + dt.timedelta(hours=i % 8), actual_duration_hours=1))
    df = parsed_frame(spark, rows)
    staged = lifecycle._sequenced(df.select("msg_partition", "msg_offset", "msg_timestamp", "container_id",
                                            "event_type", "event_time"), 12)
    hot_buckets = staged.where("container_id = 'CONT_00001'").select("_bucket").distinct().count()
    assert hot_buckets >= 3
    got = {r.msg_offset: r.previous_event_time for r in lifecycle.stage_timeline(df, 12).collect()}
    w = Window.partitionBy("container_id").orderBy("event_time", "msg_timestamp", "msg_partition", "msg_offset")
    brute = {r.msg_offset: r.p for r in df.withColumn("p", F.lag("event_time").over(w)).collect()}
    assert got == brute
