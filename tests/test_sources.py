"""Decoding messages, publishing events and landing the event table."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quayside import model
from quayside.operators import movements as mv
from quayside.plans import movement_jobs, storage_jobs
from quayside.sources import tables
from quayside.sources.messages import is_readable, parse_events, read_messages
from quayside.sources.publish import encode_events, publish
from quayside.sources.sinks import jdbc_append

from frames import assert_same_rows, spark_rows

GOOD = {"sequence_id": 3000000000, "container_id": "CONT_00007", "event_type": "CUSTOMS_SUBMITTED",
        "event_category": "CUSTOMS", "event_time": "2026-03-05T23:33:21.5", "container_type": "40FT",
        "shipping_line": "ORCA_OCEAN", "zone": "YARD_1", "weight": 18250.75, "port_name": "Saltmere Harbour",
        "planned_duration_hours": 18, "actual_duration_hours": 24, "delay_hours": 6, "system_pressure": 100,
        "status": " HOLD", "failure_reason": "DOCUMENT_VERIFICATION", "is_delayed": True, "remarks": "x" * 4000}


def _envelope(spark, values):
    rows = [(b"K", v, model.EVENT_TOPIC, 0, i, dt.datetime(2026, 3, 6), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, model.ENVELOPE_SCHEMA)


def test_decoding_rules(spark):
    # Made-up damaged messages, one per decoding rule.
    values = [
        json.dumps(GOOD).encode(),
        None, b"", b"PING", b"\x00\x00heartbeat", json.dumps(GOOD).encode()[:60],
        b'{"sequence_id": 1} trailing', b'[{"sequence_id": 1}]',
        json.dumps(dict(GOOD, planned_duration_hours=12.5, delay_hours="6", is_delayed="true",
                        event_time="23/03/2026 10:15", weight=None)).encode(),
        json.dumps(dict(GOOD, event_time="2026-03-05T23:33:21")).encode(),
        json.dumps(dict(GOOD, event_time="2026-02-30T23:33:21.123456")).encode(),
        json.dumps(dict(GOOD, event_time="2026-03-05T23:33:21.1234567")).encode(),
        json.dumps(dict(GOOD, actual_duration_hours=3000000000)).encode(),
    ]
    rows = parse_events(_envelope(spark, values)).orderBy("msg_offset").collect()
    first = rows[0]
    assert first.sequence_id == 3000000000 and first.system_pressure == 100.0 and first.status == " HOLD"
    assert first.event_time == dt.datetime(2026, 3, 5, 23, 33, 21, 500000)
    for r in rows[1:8]:
        assert all(r[f] is None for f in model.EVENT_FIELDS), r
    typed = rows[8]
    assert (typed.planned_duration_hours, typed.delay_hours, typed.is_delayed, typed.event_time, typed.weight) == \
        (None, None, None, None, None)
    assert typed.actual_duration_hours == 24 and typed.container_id == "CONT_00007"
    assert rows[9].event_time == dt.datetime(2026, 3, 5, 23, 33, 21)
    assert rows[10].event_time is None and rows[11].event_time is None
    assert rows[12].actual_duration_hours is None and rows[12].delay_hours == 6
    readable = [r[0] for r in parse_events(_envelope(spark, values)).orderBy("msg_offset")
                .select(is_readable()).collect()]
    assert readable == [True] + [False] * 7 + [True] * 5


def test_publish_then_parse_is_lossless(spark, small_dir):
    events = mv.build_events_from_movements(tables.read_movements(spark, small_dir))
    # Add rows with NULL fields, which must come back as NULL.
    nulls = events.orderBy("sequence_id").limit(3).select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in
                                     ("weight", "event_time", "status", "container_id") else F.col(f.name)
                                     for f in model.EVENT_SCHEMA.fields])
    events = events.select(*model.EVENT_FIELDS).unionByName(nulls)
    messages = encode_events(events).select(
        "key", "value", F.lit(model.EVENT_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    back = parse_events(messages).select(*model.EVENT_FIELDS)
    cols, got = spark_rows(back)
    _, exp = spark_rows(events)
    assert_same_rows(got, exp, cols, rel=0.0)
    sample = encode_events(events).where(F.col("key").isNotNull()).first()
    assert sample.key.decode() == json.loads(sample.value.decode())["container_id"]


def test_published_files_hold_each_event_once(spark, small_dir, tmp_path):
    sent = movement_jobs.publish_events(spark, small_dir)
    assert sent.columns == ["key", "value"]
    assert sent.count() == tables.read_movements(spark, small_dir).select("movement_id").distinct().count()
    folder = {"path": str(tmp_path / "messages")}
    publish(sent, "parquet", folder)
    with pytest.raises(AnalysisException):
        publish(sent, "parquet", folder)
    assert spark.read.parquet(folder["path"]).count() == sent.count()


def test_topic_gets_acknowledged_idempotent_sends():
    writer = mock.MagicMock()
    writer.format.return_value = writer.options.return_value = writer
    publish(mock.Mock(write=writer), "kafka", {"kafka.bootstrap.servers": "broker:9092"})
    writer.format.assert_called_once_with("kafka")
    writer.options.assert_called_once_with(**{
        "kafka.acks": "all", "kafka.enable.idempotence": "true", "topic": model.EVENT_TOPIC,
        "kafka.bootstrap.servers": "broker:9092"})
    writer.save.assert_called_once_with()


def test_database_rows_are_appended():
    rows = mock.MagicMock()
    jdbc_append(rows, "jdbc:postgresql://host/port", "flow_kpis", {"user": "loader"})
    rows.write.mode.assert_called_once_with("append")
    rows.write.mode.return_value.jdbc.assert_called_once_with(
        "jdbc:postgresql://host/port", "flow_kpis", properties={"user": "loader"})


def test_ingest_is_idempotent_and_quarantines(spark, small_dir):
    run = tempfile.mkdtemp(prefix="quayside-ingest-")
    src = tables.table_path(small_dir, "container_messages")
    table, quarantine = os.path.join(run, "events"), os.path.join(run, "quarantine")
    storage_jobs.ingest_events(spark, src, table, quarantine)
    first = spark_rows(storage_jobs.read_event_table(spark, table))
    again = os.path.join(run, "again")
    storage_jobs.ingest_events(spark, src, again, os.path.join(run, "quarantine_again"))
    assert_same_rows(spark_rows(storage_jobs.read_event_table(spark, again))[1], first[1], first[0])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        storage_jobs.ingest_events(spark, src, table, quarantine)
    assert_same_rows(spark_rows(storage_jobs.read_event_table(spark, table))[1], first[1], first[0])
    messages = read_messages(spark, src)
    parsed = parse_events(messages)
    readable_values = parse_events(messages, keep=("value",)).where(is_readable()).select("value").distinct().count()
    assert len(first[1]) == readable_values
    assert spark.read.parquet(quarantine).count() == parsed.where(~is_readable()).count()
    copies = sum(r[first[0].index("copies")] for r in first[1])
    assert copies == parsed.where(is_readable()).count()


def test_only_a_single_object_is_an_event(spark):
    # Made-up values that hold more or less than one JSON object.
    values = [b'{"sequence_id": 1}{"sequence_id": 2}', b'{"sequence_id": 1}] junk', b'{"sequence_id": 1},{"_end": true}',
              b'{"sequence_id": 1} junk }', b"{'sequence_id': 1}", b'{"sequence_id": 1, "zone": "\xff"}', b'{"sequence_id": 1},{"sequence_id": 2}',
              b' {"sequence_id": 1} \n']
    rows = parse_events(_envelope(spark, values)).orderBy("msg_offset").collect()
    assert [r.sequence_id for r in rows] == [None] * 7 + [1]
    assert all(r[f] is None for r in rows[:7] for f in model.EVENT_FIELDS)


def test_messages_are_decoded_where_they_are_read(spark, small_dir):
    plan = parse_events(read_messages(spark, tables.table_path(small_dir, "container_messages")))
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()


def test_jobs_on_a_topic_without_messages(spark, tmp_path):
    from quayside.plans import storage_jobs
    from quayside.streaming import jobs
    for table in ("stage_model", "status_rules"):
        spark.read.parquet(tables.table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), table)).write.parquet(
            str(tmp_path / f"{table}.parquet"))
    spark.createDataFrame([], model.ENVELOPE_SCHEMA).write.parquet(str(tmp_path / "container_messages.parquet"))
    for job in (storage_jobs.ingest_event_table, jobs.archive_raw_messages, jobs.container_state_stream):
        assert job(spark, str(tmp_path)).count() == 0
