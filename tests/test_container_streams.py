"""Alerts and silences: the same table for any micro-batches, after a restart, and by hand-worked cases."""

from __future__ import annotations

import datetime as dt
import functools
import json
import os

import pytest

from quayside import model
from quayside.operators import kpis
from quayside.sources import changes
from quayside.streaming import containers
from quayside.streaming import pipeline as P
from quayside.streaming.jobs import stream_container_alerts, stream_silent_containers

from frames import assert_same_rows, spark_rows
from test_streaming import AVAILABLE_NOW, _source, _publish, messages, run_dir

T0 = dt.datetime(2026, 3, 2)
HOUR = dt.timedelta(hours=1)
JOBS = {"alerts": (containers.start_container_alerts, containers.read_alerts, stream_container_alerts),
        "silences": (containers.start_silent_containers, containers.read_silences, stream_silent_containers)}


@pytest.mark.parametrize("name", JOBS)
def test_small_batches_and_a_restart_change_nothing(spark, run_dir, messages, small_dir, name):
    start, read, job = JOBS[name]
    src, paths = _source(spark, run_dir, messages, parts=4, first=2)
    for _ in range(2):
        start(P.message_stream(spark, src, max_files_per_trigger=1), f"{run_dir}/{name}", f"{run_dir}/ck", trigger=AVAILABLE_NOW).awaitTermination()
        _publish(paths[2:], src, start_index=2)
        paths = paths[:2]
    cols, got = spark_rows(read(spark, f"{run_dir}/{name}"))
    assert_same_rows(got, spark_rows(job(spark, small_dir))[1], cols)
    if name == "alerts":
        levels = kpis.executive_kpis(P.enriched_events(messages)).where("container_id IS NOT NULL AND executive_alert_level = 'CRITICAL'")
        assert sum(r[cols.index("critical_events")] for r in got) == levels.count()


@pytest.mark.parametrize("name", JOBS)
def test_merged_after_each_batch_and_without_python_calls(spark, run_dir, messages, small_dir, name, monkeypatch, capsys):
    start, read, job = JOBS[name]
    cols, expected = spark_rows(job(spark, small_dir))
    monkeypatch.setattr(changes, "merging_writer", functools.partial(changes.merging_writer, merge_every=1))
    monkeypatch.setattr(containers, "OFFSETS", 100)
    src, _ = _source(spark, run_dir, messages, parts=3, first=3)
    query = start(P.message_stream(spark, src, max_files_per_trigger=1), f"{run_dir}/{name}", f"{run_dir}/ck", trigger=AVAILABLE_NOW)
    query.awaitTermination()
    assert_same_rows(spark_rows(read(spark, f"{run_dir}/{name}"))[1], expected, cols)
    # A call for each container would outweigh all other work.
    query.explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Pandas" not in plan and "Python" not in plan


def feed(spark, run_dir, start, batches):
    """Run the stream once per batch of made-up (container, fields) messages, each received an hour after the last; yields after each."""
    offset = 0
    os.makedirs(f"{run_dir}/topic")
    for n, batch in enumerate(batches):
        rows = []
        for container, fields in batch:
            rows.append((None, json.dumps({"container_id": container, **fields}).encode(), model.EVENT_TOPIC, 0, offset, T0 + offset * HOUR, 0))
            offset += 1
        spark.createDataFrame(rows, model.ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{run_dir}/staged-{n}")
        _publish([f"{run_dir}/staged-{n}"], f"{run_dir}/topic", n)
        start(P.message_stream(spark, f"{run_dir}/topic"), f"{run_dir}/table", f"{run_dir}/ck", trigger=AVAILABLE_NOW).awaitTermination()
        yield n


def test_alert_opens_once_and_closes(spark, run_dir):
    high, low, unknown = {"delay_hours": 40, "system_pressure": 50}, {"delay_hours": 1}, {"delay_hours": 50}
    batches = [[("A", low), ("A", high), ("B", high)], [("A", high), (None, high)], [("B", low), ("B", unknown)], [("A", low), ("A", low)]]
    assert len(list(feed(spark, run_dir, containers.start_container_alerts, batches))) == 4
    risk = 40 * 2 + 50 * 0.5 + (40 * 2 + 50 * 0.5) * 0.3
    found = containers.read_alerts(spark, f"{run_dir}/table").orderBy("opened_offset").collect()
    assert [tuple(r) for r in found] == [
        (0, "A", 1, T0 + HOUR, T0 + 7 * HOUR, 2, risk), (0, "B", 2, T0 + 2 * HOUR, T0 + 5 * HOUR, 1, risk),
        (0, "B", 6, T0 + 6 * HOUR, None, 1, None)]


def test_late_message_splits_a_silence(spark, run_dir):
    def at(hours, stage="YARD_ENTER"):
        return {"event_time": (T0 + hours * HOUR).isoformat(), "event_type": stage}

    def silences():
        rows = containers.read_silences(spark, f"{run_dir}/table").orderBy("container_id", "silent_since").collect()
        return [(r.container_id, (r.silent_since - T0) / HOUR, r.last_stage, r.moved_at and (r.moved_at - T0) / HOUR) for r in rows]

    batches = [[("A", at(0)), ("B", at(47))], [("B", at(48))], [("A", at(200)), ("B", at(50, "DELIVERED"))], [("A", at(100, "GATE_OUT"))],
               [("A", at(60)), ("A", at(100, "CUSTOMS_CLEAR"))]]
    expected = [[], [("A", 0, "YARD_ENTER", None)], [("A", 0, "YARD_ENTER", 200)],
                [("A", 0, "YARD_ENTER", 100), ("A", 100, "GATE_OUT", 200)], [("A", 0, "YARD_ENTER", 60), ("A", 100, "CUSTOMS_CLEAR", 200)]]
    for n in feed(spark, run_dir, containers.start_silent_containers, batches):
        assert silences() == expected[n], n
