"""Streaming jobs replayed from files: stream equals batch, restarts, late rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside import model
from quayside.functions.features import enrich
from quayside.operators import kpis, lifecycle, tower
from quayside.session import RECOMMENDED_CONF
from quayside.sources import changes, sinks, tables
from quayside.sources.messages import parse_events, read_messages
from quayside.streaming import pipeline as P
from quayside.streaming import run_report

from frames import assert_same_rows, spark_rows

AVAILABLE_NOW = {"availableNow": True}


def _write_parts(spark, messages, folder, parts):
    """Write the messages as ``parts`` files ordered by offset, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    ordered = messages.withColumn("_part", F.ntile(parts).over(Window.orderBy("partition", "offset")))
    paths = []
    for i in range(1, parts + 1):
        tmp = tempfile.mkdtemp(prefix="part-", dir=folder + "_staging")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(tmp)
        paths.append(tmp)
    return paths


def _publish(paths, folder, start_index=0):
    """Move written part files into the source folder with distinct modification times."""
    base = 1_700_000_000
    for i, p in enumerate(paths, start=start_index):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:04d}.parquet")
                os.replace(os.path.join(p, name), target)
                os.utime(target, (base + i * 10, base + i * 10))


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="quayside-stream-")


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    return read_messages(spark, tables.table_path(small_dir, "container_messages"))


def _source(spark, run_dir, messages, parts=4, first=None):
    src = os.path.join(run_dir, "topic")
    os.makedirs(src, exist_ok=True)
    os.makedirs(src + "_staging", exist_ok=True)
    paths = _write_parts(spark, messages, src, parts)
    _publish(paths[:first] if first else paths, src)
    return src, paths


def _same(df, expected):
    cols, got = spark_rows(df)
    ecols, exp = spark_rows(expected.select(*cols))
    assert_same_rows(got, exp, cols)


def test_enriched_table_equals_batch_across_restart(spark, run_dir, messages):
    src, paths = _source(spark, run_dir, messages, parts=4, first=2)
    table, ck = os.path.join(run_dir, "enriched"), os.path.join(run_dir, "ck")
    q = P.start_enriched_table(P.message_stream(spark, src, max_files_per_trigger=1), table, ck, AVAILABLE_NOW)
    q.awaitTermination()
    assert spark.read.parquet(table).count() < messages.count()
    _publish(paths[2:], src, start_index=2)
    q = P.start_enriched_table(P.message_stream(spark, src, max_files_per_trigger=1), table, ck, AVAILABLE_NOW)
    q.awaitTermination()
    _same(spark.read.parquet(table).select(*model.ENRICHED_FIELDS), enrich(parse_events(messages)))


def test_kpi_tables_from_one_query_equal_batch(spark, run_dir, messages):
    src, _ = _source(spark, run_dir, messages, parts=3)
    q = P.start_kpi_tables(P.message_stream(spark, src, max_files_per_trigger=1), run_dir,
                           os.path.join(run_dir, "ck"), AVAILABLE_NOW)
    q.awaitTermination()
    enriched = enrich(parse_events(messages))
    for name, projection in P.KPI_PROJECTIONS.items():
        _same(sinks.read_batches(spark, os.path.join(run_dir, name)),
              kpis.sink_projection(projection(enriched)))


def test_replayed_batch_is_not_written_twice(spark, run_dir, messages):
    table = os.path.join(run_dir, "bottleneck")
    batch = kpis.sink_projection(kpis.bottleneck_kpis(enrich(parse_events(messages))))
    sinks.write_batch(batch, table, 0)
    sinks.write_batch(batch, table, 0)
    assert sinks.read_batches(spark, table).count() == batch.count()


@pytest.fixture()
def recommended_state_store(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, RECOMMENDED_CONF[key])
    yield
    spark.conf.set(key, before)


@pytest.mark.usefixtures("recommended_state_store")
def test_container_state_stream_equals_batch(spark, run_dir, messages, small_dir):
    src, paths = _source(spark, run_dir, messages, parts=4, first=3)
    stages = tables.read_stage_model(spark, small_dir)
    table, ck = os.path.join(run_dir, "state"), os.path.join(run_dir, "ck")
    P.start_container_state(P.message_stream(spark, src, max_files_per_trigger=1), stages, table, ck,
                            AVAILABLE_NOW).awaitTermination()
    _publish(paths[3:], src, start_index=3)
    P.start_container_state(P.message_stream(spark, src, max_files_per_trigger=1), stages, table, ck,
                            AVAILABLE_NOW).awaitTermination()
    state = changes.read_latest(spark, table, ["container_id"]).select(*lifecycle.STATE_COLUMNS)
    assert state.count() == state.select("container_id").distinct().count()
    _same(state, lifecycle.container_state(parse_events(messages), stages).select(*lifecycle.STATE_COLUMNS))


def test_flow_updates_last_value_equals_batch(spark, run_dir, messages):
    src, _ = _source(spark, run_dir, messages, parts=1)
    table = os.path.join(run_dir, "flow")
    P.start_flow_updates(P.message_stream(spark, src), table, os.path.join(run_dir, "ck"),
                         trigger=AVAILABLE_NOW).awaitTermination()
    got = changes.read_latest(spark, table, P.FLOW_KEYS).select(*kpis.FLOW_COLUMNS)
    _same(got, kpis.flow_kpis(enrich(parse_events(messages))))


def test_flow_final_emits_closed_windows_once(spark, run_dir, messages):
    src, _ = _source(spark, run_dir, messages, parts=1)
    table = os.path.join(run_dir, "flow_final")
    P.start_flow_final(P.message_stream(spark, src), table, os.path.join(run_dir, "ck"),
                       trigger=AVAILABLE_NOW).awaitTermination()
    events = enrich(parse_events(messages))
    newest = events.select(F.max("event_time")).first()[0]
    expected = kpis.flow_kpis(events).where(F.col("window_end") <= F.lit(newest - dt.timedelta(minutes=1)))
    _same(spark.read.parquet(table).select(*kpis.FLOW_COLUMNS), expected)


def test_live_buffer_keeps_newest(spark, run_dir, messages):
    src, _ = _source(spark, run_dir, messages, parts=3)
    table = os.path.join(run_dir, "buffer")
    P.start_live_buffer(P.message_stream(spark, src, max_files_per_trigger=1), table, os.path.join(run_dir, "ck"),
                        n=250, trigger=AVAILABLE_NOW).awaitTermination()
    _same(P.read_snapshot(spark, table).select(*model.PARSED_FIELDS), tower.live_window(parse_events(messages), 250))


def test_archive_survives_restart_without_duplicates(spark, run_dir, messages):
    src, paths = _source(spark, run_dir, messages, parts=3, first=1)
    table, ck = os.path.join(run_dir, "raw"), os.path.join(run_dir, "ck")
    P.start_archive(P.message_stream(spark, src), table, ck, AVAILABLE_NOW).awaitTermination()
    P.start_archive(P.message_stream(spark, src), table, ck, AVAILABLE_NOW).awaitTermination()
    _publish(paths[1:], src, start_index=1)
    P.start_archive(P.message_stream(spark, src), table, ck, AVAILABLE_NOW).awaitTermination()
    archived = spark.read.parquet(table)
    assert archived.count() == messages.count()
    cols = [f.name for f in model.ENVELOPE_SCHEMA.fields]
    _same(archived.select(*cols), messages.select(*cols))


def _late_batch(spark, times, offset):
    # Made-up messages for one stage at the given event times.
    rows = []
    for i, t in enumerate(times):
        body = {"sequence_id": offset + i, "container_id": "CONT_00001", "event_type": "YARD_ENTER",
                "event_time": f"2026-03-02T{t}", "status": "SUCCESS", "delay_hours": 0}
        rows.append((b"CONT_00001", json.dumps(body).encode(), model.EVENT_TOPIC, 0, offset + i,
                     dt.datetime(2026, 3, 2, 0, 10), 0))
    return spark.createDataFrame(rows, model.ENVELOPE_SCHEMA)


def test_late_rows_are_dropped_after_watermark(spark, run_dir):
    src = os.path.join(run_dir, "topic")
    os.makedirs(src)
    batches = [["00:00:10", "00:00:50"], ["00:01:00", "00:00:59"], ["00:05:00"], ["00:05:30"], ["00:00:30", "00:04:45"]]
    updates, final = os.path.join(run_dir, "updates"), os.path.join(run_dir, "final")
    offset = 0
    for i, times in enumerate(batches):
        staging = tempfile.mkdtemp(prefix="late-", dir=run_dir)
        _late_batch(spark, times, offset).coalesce(1).write.mode("overwrite").parquet(staging)
        _publish([staging], src, start_index=i)
        offset += len(times)
        P.start_flow_updates(P.message_stream(spark, src), updates, os.path.join(run_dir, "ck_u"),
                             trigger=AVAILABLE_NOW).awaitTermination()
        P.start_flow_final(P.message_stream(spark, src), final, os.path.join(run_dir, "ck_f"),
                           trigger=AVAILABLE_NOW).awaitTermination()
    got = spark.read.option("basePath", updates).parquet(updates)
    per_batch = {}
    for r in got.collect():
        per_batch.setdefault(r.batch_id, []).append((r.window_start.strftime("%H:%M"), r.containers_processed))
    emitted = [sorted(v) for _, v in sorted(per_batch.items()) if v]
    assert emitted == [[("00:00", 2)], [("00:00", 3), ("00:01", 1)], [("00:05", 1)], [("00:05", 2)], [("00:04", 1)]]
    closed = sorted((r.window_start.strftime("%H:%M"), r.containers_processed)
                    for r in spark.read.parquet(final).collect())
    assert closed == [("00:00", 3), ("00:01", 1)]


def test_preview_to_memory_table(spark, run_dir, messages):
    src, _ = _source(spark, run_dir, messages, parts=1)
    q = P.start_preview(P.enriched_events(P.message_stream(spark, src)), "append", AVAILABLE_NOW,
                        sink="memory", name="enriched_preview")
    q.awaitTermination()
    assert spark.table("enriched_preview").count() == messages.count()


def test_decode_envelope_gives_text(spark, messages):
    from quayside.sources.messages import decode_envelope
    row = decode_envelope(messages.where(F.col("key").isNotNull())).first()
    assert row.kafka_key.startswith("CONT_") and isinstance(row.json_data, str)


def test_hourly_distinct_stream_within_bounds(spark, run_dir, messages):
    src, _ = _source(spark, run_dir, messages, parts=2)
    table = os.path.join(run_dir, "hourly")
    P.start_hourly_distinct(P.message_stream(spark, src, max_files_per_trigger=1), table,
                            os.path.join(run_dir, "ck"), trigger=AVAILABLE_NOW).awaitTermination()
    got = {(r.hour_start, r.event_type): (r.events, r.containers_estimate)
           for r in changes.read_latest(spark, table, P.HOURLY_KEYS).collect()}
    events = parse_events(messages).where(F.col("event_time").isNotNull() & F.col("container_id").isNotNull())
    exact = (events.groupBy(F.date_trunc("hour", "event_time").alias("h"), "event_type")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("container_id").alias("c")).collect())
    assert len(exact) == len(got)
    for r in exact:
        n, est = got[(r.h, r.event_type)]
        assert n == r.n and abs(est - r.c) <= 0.05 * r.c and (r.c >= 10 or est == r.c)


def test_processor_tables_equal_batch(spark, small_dir):
    from quayside.plans.storage_jobs import kpi_tables
    from quayside.streaming import jobs
    counts = {r.table: r.rows for r in jobs.run_port_streams(spark, small_dir).collect()}
    messages = read_messages(spark, tables.table_path(small_dir, "container_messages"))
    enriched = enrich(parse_events(messages))
    assert counts["enriched_events"] == messages.count()
    expected = kpi_tables(enriched)
    for name in P.KPI_PROJECTIONS:
        assert counts[name] == expected[name].count()
    newest = enriched.select(F.max("event_time")).first()[0]
    closed = kpis.flow_kpis(enriched).where(F.col("window_end") <= F.lit(newest - dt.timedelta(minutes=1)))
    assert counts["flow_kpis"] == closed.count()


def test_processor_restart_neither_loses_nor_repeats_rows(spark, run_dir, messages):
    src, paths = _source(spark, run_dir, messages, parts=2, first=1)
    root, shown = os.path.join(run_dir, "tables"), []

    def run(previews=()):
        for q in P.run_processor(spark, src, root, os.path.join(run_dir, "ck"), trigger=AVAILABLE_NOW,
                                 previews=previews, show=shown.append):
            q.awaitTermination()
    run()
    _publish(paths[1:], src, start_index=1)
    run(previews=["enriched_events", "flow_kpis", *P.KPI_PROJECTIONS])
    enriched = enrich(parse_events(messages))
    _same(spark.read.parquet(os.path.join(root, "enriched_events")), enriched)
    for name, projection in P.KPI_PROJECTIONS.items():
        stored = sinks.read_batches(spark, os.path.join(root, name))
        assert "kpi_category" not in stored.columns
        _same(stored, projection(enriched).select(*stored.columns))
    flow = sinks.read_batches(spark, os.path.join(root, "flow_kpis"))
    assert flow.columns == kpis.FLOW_COLUMNS
    assert 0 < flow.count() == flow.select("window_start", "event_type").distinct().count()
    assert {text.split()[0] for text in shown} == {
        f"preview_{name}" for name in ("enriched_events", "flow_kpis", *P.KPI_PROJECTIONS)}


def test_changed_rows_take_the_place_of_earlier_ones(spark, run_dir):
    table, latest = os.path.join(run_dir, "state"), {}
    stages = [os.path.join(table, f"batch_id={n}") for n in range(10)]
    write = changes.changes_writer(table, ["container_id"], merge_every=3)
    for n in range(10):
        rows = {f"CONT_{i}": n for i in range(n % 4, 40, n + 1)}
        latest |= rows
        before = {p: sorted(os.listdir(p)) for p in stages if os.path.exists(p)}
        write(spark.createDataFrame(list(rows.items()), "container_id string, step int"), n)
        write(spark.createDataFrame([("CONT_0", -1)], "container_id string, step int"), n)  # a replay adds nothing
        assert all(sorted(os.listdir(p)) == files for p, files in before.items() if os.path.exists(p))
        assert dict(changes.read_latest(spark, table, ["container_id"]).collect()) == latest
    assert [os.path.exists(p) for p in stages] == [False] * 5 + [True] * 5
    assert sorted(os.listdir(os.path.join(table, "_merged"))) == ["up_to=5", "up_to=8"]
    # Another run removes nothing that it did not write itself.
    changes.changes_writer(table, ["container_id"], merge_every=1)(spark.createDataFrame([("X", 1)], "container_id string, step int"), 10)
    assert os.path.exists(stages[9]) and changes.read_latest(spark, table, ["container_id"]).count() == len(latest) + 1


def test_run_report_counts_every_output(spark, run_dir, messages):
    src, paths = _source(spark, run_dir, messages, parts=2, first=1)

    def report():
        found = run_report.run_and_report(spark, src, run_dir, os.path.join(run_dir, "ck"), AVAILABLE_NOW, show=len).collect()
        return {(r.kind, r.output): r for r in found}
    report()
    _publish(paths[1:], src, start_index=1)
    found, again = report(), report()
    assert {k: v for k, v in found.items() if k[0] == "table"} == {k: v for k, v in again.items() if k[0] == "table"}
    enriched = enrich(parse_events(messages))
    for name, projection in P.KPI_PROJECTIONS.items():
        assert found["table", name].row_count == found["preview", name].row_count == projection(enriched).count()
    windows = kpis.flow_kpis(enriched)
    shown = found["preview", "flow_kpis"]
    assert (shown.row_count, shown.first_window_start) == (windows.count(), windows.select(F.min("window_start")).first()[0])
    assert found["preview", "enriched_events"].row_count == messages.count() and len(found) == 11


def test_single_file_on_another_file_system_is_replayed(spark, run_dir, small_dir, messages):
    hadoop = spark._jsc.hadoopConfiguration()
    hadoop.set("fs.viewfs.mounttable.topic.link./in", f"file://{os.path.abspath(small_dir)}")
    stream = P.message_stream(spark, "viewfs://topic/in/container_messages.parquet")
    P.start_archive(stream, os.path.join(run_dir, "raw"), os.path.join(run_dir, "ck"), AVAILABLE_NOW).awaitTermination()
    assert spark.read.parquet(os.path.join(run_dir, "raw")).count() == messages.count()
