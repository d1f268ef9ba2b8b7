"""Finite replays of the streaming jobs over a stored copy of the topic.

Each function takes ``(spark, data_dir)``, replays the folder's topic copy
through the streaming job with an ``availableNow`` trigger (every stored
message, then one batch without new data so watermarks advance), writes under
a fresh folder of the shared checkpoint root, and returns what the job stored.
The same ``start_*`` functions run against a live topic with a processing-time
trigger (see ``run_port_streams``).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from quayside import model
from quayside.operators.kpis import FLOW_COLUMNS
from quayside.session import new_run_dir
from quayside.sources import changes, sinks, tables
from quayside.sources.messages import parse_events
from quayside.sources.tables import dimension, read_stage_model
from quayside.streaming import containers, run_report
from quayside.streaming import pipeline as P

log = logging.getLogger(__name__)

REPLAY = {"availableNow": True}


def _replay(spark: SparkSession, data_dir: str, job: str):
    """A fresh run folder and the stored topic as a stream."""
    run = new_run_dir(spark, job)
    envelope = P.message_stream(spark, tables.table_path(data_dir, "container_messages"))
    return run, envelope


def _finish(query) -> None:
    query.awaitTermination()
    query.stop()


def stream_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into the enriched event table (every message once); returns the table."""
    run, env = _replay(spark, data_dir, "stream_enriched_events")
    table = os.path.join(run, "enriched_events")
    _finish(P.start_enriched_table(env, table, os.path.join(run, "_checkpoint"), REPLAY))
    return spark.read.parquet(table).select(*model.ENRICHED_FIELDS)


def stream_flow_kpis_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow indicators emitted once per 1-minute window after the 1-minute watermark closes it."""
    run, env = _replay(spark, data_dir, "stream_flow_kpis_final")
    table = os.path.join(run, "flow_final")
    _finish(P.start_flow_final(env, table, os.path.join(run, "_checkpoint"), trigger=REPLAY))
    return spark.read.parquet(table).select(*FLOW_COLUMNS)


def stream_flow_kpis_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow indicators re-emitted per changed window at each trigger; returns each window's last value."""
    run, env = _replay(spark, data_dir, "stream_flow_kpis_updates")
    table = os.path.join(run, "flow_updates")
    _finish(P.start_flow_updates(env, table, os.path.join(run, "_checkpoint"), trigger=REPLAY))
    return changes.read_latest(spark, table, P.FLOW_KEYS).select(*FLOW_COLUMNS)


def stream_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored flow KPI table: closed windows without their bounds, one write per micro-batch."""
    run, env = _replay(spark, data_dir, "stream_flow_table")
    table = os.path.join(run, "flow_kpis")
    _finish(P.start_flow_table(env, table, os.path.join(run, "_checkpoint"), trigger=REPLAY))
    return sinks.read_batches(spark, table).select(*FLOW_COLUMNS[2:])


def _kpi_table(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    run, env = _replay(spark, data_dir, f"stream_{name}")
    table = os.path.join(run, name)
    _finish(P.start_kpi_table(env, name, table, os.path.join(run, "_checkpoint"), REPLAY))
    return sinks.read_batches(spark, table).select(*columns)


def stream_bottleneck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bottleneck KPI table kept current from the topic (label column dropped)."""
    from quayside.operators.kpis import BOTTLENECK_COLUMNS
    return _kpi_table(spark, data_dir, "bottleneck_kpis", BOTTLENECK_COLUMNS[:-1])


def stream_customs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customs KPI table kept current from the topic (label column dropped)."""
    from quayside.operators.kpis import CUSTOMS_COLUMNS
    return _kpi_table(spark, data_dir, "customs_kpis", CUSTOMS_COLUMNS[:-1])


def stream_congestion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored congestion KPI table kept current from the topic (label column dropped)."""
    from quayside.operators.kpis import CONGESTION_COLUMNS
    return _kpi_table(spark, data_dir, "congestion_kpis", CONGESTION_COLUMNS[:-1])


def stream_executive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored executive KPI table kept current from the topic (label column dropped)."""
    from quayside.operators.kpis import EXECUTIVE_COLUMNS
    return _kpi_table(spark, data_dir, "executive_kpis", EXECUTIVE_COLUMNS[:-1])


def container_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The container state table upserted by container as events arrive; returns the final table."""
    from quayside.operators.lifecycle import STATE_COLUMNS, container_state
    run, env = _replay(spark, data_dir, "container_state_stream")
    table = os.path.join(run, "container_state")
    stages = dimension(read_stage_model(spark, data_dir))
    _finish(P.start_container_state(env, stages, table, os.path.join(run, "_checkpoint"), REPLAY))
    none = container_state(parse_events(spark.createDataFrame([], model.ENVELOPE_SCHEMA)), stages)
    return changes.read_latest(spark, table, ["container_id"], none.schema).select(*STATE_COLUMNS)


def live_buffer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control tower's rolling buffer of the newest 3,000 messages, refreshed per micro-batch."""
    run, env = _replay(spark, data_dir, "live_buffer_stream")
    table = os.path.join(run, "live_buffer")
    _finish(P.start_live_buffer(env, table, os.path.join(run, "_checkpoint"), 3000, REPLAY))
    return P.read_snapshot(spark, table).select(*model.PARSED_FIELDS)


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic unchanged, partitioned by broker UTC date; restarts add nothing twice."""
    run, env = _replay(spark, data_dir, "archive_raw_messages")
    table = os.path.join(run, "raw_messages")
    _finish(P.start_archive(env, table, os.path.join(run, "_checkpoint"), REPLAY))
    schema = StructType([*model.ENVELOPE_SCHEMA.fields, StructField("ingest_date", DateType())])
    return spark.read.schema(schema).parquet(table)


def stream_hourly_distinct_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming events and HyperLogLog distinct containers per event-time hour and stage."""
    run, env = _replay(spark, data_dir, "stream_hourly_distinct_containers")
    table = os.path.join(run, "hourly_distinct")
    _finish(P.start_hourly_distinct(env, table, os.path.join(run, "_checkpoint"), trigger=REPLAY))
    return changes.read_latest(spark, table, P.HOURLY_KEYS).select(
        "hour_start", "event_type", "events", "containers_estimate")


def run_port_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processor: enriched events, the four per-event KPI tables and the flow table, together.

    Each message is decoded once, into the enriched table that feeds the
    others; its preview goes to the log.  Returns (table, rows) of what was stored.
    """
    from pyspark.sql import functions as F
    run = new_run_dir(spark, "run_port_streams")
    queries = P.run_processor(spark, tables.table_path(data_dir, "container_messages"), run,
                              os.path.join(run, "_checkpoints"), trigger=REPLAY,
                              previews=["enriched_events"], show=log.info)
    for q in queries:
        _finish(q)
    names = ["enriched_events", "flow_kpis", *P.KPI_PROJECTIONS]
    parts = [sinks.read_batches(spark, os.path.join(run, n)).groupBy().count()
             .select(F.lit(n).alias("table"), F.col("count").alias("rows")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_container_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per critical spell of a container, opened and closed as its messages arrive; returns the alert table."""
    run, env = _replay(spark, data_dir, "stream_container_alerts")
    table = os.path.join(run, "alerts")
    _finish(containers.start_container_alerts(env, table, os.path.join(run, "_checkpoint"), REPLAY))
    return containers.read_alerts(spark, table)


def stream_silent_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per silence of 48 hours or more on a container's way, corrected by late messages; returns the reports."""
    run, env = _replay(spark, data_dir, "stream_silent_containers")
    table = os.path.join(run, "stretches")
    _finish(containers.start_silent_containers(env, table, os.path.join(run, "_checkpoint"), trigger=REPLAY))
    return containers.read_silences(spark, table)


def processor_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor with its five KPI tables and six previews; returns how many rows each received."""
    run = new_run_dir(spark, "processor_run_report")
    return run_report.run_and_report(spark, tables.table_path(data_dir, "container_messages"), run,
                                     os.path.join(run, "_checkpoints"), REPLAY, show=log.info)
