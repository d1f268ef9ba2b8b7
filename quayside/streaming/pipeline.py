"""Structured Streaming jobs over the container event topic.

Each ``start_*`` function takes a streaming envelope DataFrame (from
``message_stream``), a table path and a checkpoint path, and starts one query.
Exactly-once storage comes from two mechanisms:

* the Parquet file sink (append mode) commits each micro-batch to its own
  metadata log, so a restart from the checkpoint never writes a batch twice;
* ``foreachBatch`` writers put micro-batch ``n`` into partition ``batch_id=n``,
  which appears whole (``sources.sinks.write_batch``), so a replayed batch finds
  its rows there and adds none.

Tables whose rows change (container state, alerts, silences, windows that are still
open) get what each batch changed; ``sources.changes`` merges that when they are read,
and from time to time in storage.  The live buffer is written as
versioned snapshots ``version=n``: batch ``n`` merges its rows into the newest
version below ``n`` and writes version ``n``; readers take the newest one.  A
replayed batch gives the same table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import model
from quayside.functions.features import enrich
from quayside.functions.timecols import utc_date
from quayside.operators import kpis, lifecycle, tower
from quayside.sources import changes, folders, sinks
from quayside.sources.messages import parse_events

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
MAX_OFFSETS_PER_TRIGGER = 10_000_000  # a backlog is worked off in batches of at most this many messages
KPI_PROJECTIONS = {
    "bottleneck_kpis": kpis.bottleneck_kpis,
    "customs_kpis": kpis.customs_kpis,
    "congestion_kpis": kpis.congestion_kpis,
    "executive_kpis": kpis.executive_kpis,
}


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The event topic as a streaming envelope.

    ``fmt="kafka"`` subscribes to the topic from its earliest offset (the
    options give the brokers); any file format replays stored envelopes with
    the declared envelope schema.  A path naming a single file is turned into a
    one-file glob, since the file source lists folders.

    The source's own partitions decode the messages.  A topic with few partitions
    can be read in more tasks by the source's ``minPartitions`` option.
    """
    options = dict(options or {})
    if fmt == "kafka":
        opts = {"subscribe": model.EVENT_TOPIC, "startingOffsets": "earliest",
                "maxOffsetsPerTrigger": str(MAX_OFFSETS_PER_TRIGGER)}
        opts.update(options)
        stream = spark.readStream.format("kafka").options(**opts).load()
    else:
        reader = spark.readStream.schema(model.ENVELOPE_SCHEMA).format(fmt).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.load(_listable(spark, source))
    return stream


def _listable(spark: SparkSession, path: str) -> str:
    if folders.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def stream_to_table(df: DataFrame, write_batch, checkpoint: str, trigger: dict | None = None,
                    mode: str = "append", drop: tuple[str, ...] = ()) -> StreamingQuery:
    """Write each micro-batch of ``df`` with ``write_batch(batch_df, batch_id)``.

    ``drop`` names columns the stored table leaves out (labels, window
    bounds).  The checkpoint belongs to this sink alone.  Use
    ``sources.sinks.batch_partition_writer`` for exactly-once Parquet tables or
    ``sources.sinks.jdbc_batch_writer`` for a reporting database.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop(*[c for c in drop if c in batch.columns]), batch_id)
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


FLOW_KEYS = ["window_start", "event_type"]
HOURLY_KEYS = ["hour_start", "event_type"]
SINK_DROP = ("kpi_category", "window_start", "window_end")


def enriched_events(envelope: DataFrame) -> DataFrame:
    """Parsed and enriched events of a (streaming) envelope."""
    return enrich(parse_events(envelope))


def start_enriched_table(envelope: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append every enriched event (unreadable and retried included) to a Parquet table."""
    writer = (enriched_events(envelope).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def read_enriched_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """New rows of a table kept by ``start_enriched_table``, as a stream.

    The table's commit log says which files count, so a batch that was written
    twice is read once.
    """
    schema = enriched_events(spark.createDataFrame([], model.ENVELOPE_SCHEMA)).schema
    return spark.readStream.schema(schema).parquet(table_path)


def flow_windows(enriched: DataFrame, width: str = "1 minute", lateness: str = "1 minute") -> DataFrame:
    """Flow indicators of enriched events per event-time window and stage under a watermark."""
    events = enriched.where(F.col("event_time").isNotNull())
    return kpis.flow_from_partials(kpis.flow_partials(events.withWatermark("event_time", lateness), width))


def flow_stream(envelope: DataFrame, width: str = "1 minute", lateness: str = "1 minute") -> DataFrame:
    """Flow indicators of the topic's messages (see ``flow_windows``)."""
    return flow_windows(enriched_events(envelope), width, lateness)


def start_flow_final(envelope: DataFrame, table_path: str, checkpoint: str, width: str = "1 minute",
                     lateness: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Emit each window once, after the watermark closes it (append mode, file sink)."""
    writer = (flow_stream(envelope, width, lateness).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_flow_updates(envelope: DataFrame, table_path: str, checkpoint: str, width: str = "1 minute",
                       lateness: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Re-emit every changed window with its value so far at each trigger (update mode)."""
    return stream_to_table(flow_stream(envelope, width, lateness), changes.changes_writer(table_path, FLOW_KEYS),
                           checkpoint, trigger, mode="update")


def start_flow_table(envelope: DataFrame, table_path: str, checkpoint: str, width: str = "1 minute",
                     lateness: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Store closed flow windows in the flow KPI table without window bounds."""
    return stream_to_table(flow_stream(envelope, width, lateness), sinks.batch_partition_writer(table_path),
                           checkpoint, trigger, drop=SINK_DROP)


def start_kpi_table(envelope: DataFrame, table: str, table_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep one per-event KPI table (bottleneck, customs, congestion, executive) current."""
    return stream_to_table(KPI_PROJECTIONS[table](enriched_events(envelope)),
                           sinks.batch_partition_writer(table_path), checkpoint, trigger, drop=SINK_DROP)


def start_kpi_tables(envelope: DataFrame, root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write the four per-event KPI tables from one query: the topic is read and parsed once.

    Each micro-batch is enriched once and persisted for the writes, then
    released; each table gets the batch in its own ``batch_id`` partition.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for name, projection in KPI_PROJECTIONS.items():
                sinks.write_batch(kpis.sink_projection(projection(df)), os.path.join(root, name), batch_id)
        finally:
            df.unpersist()
    writer = (enriched_events(envelope).writeStream.outputMode("append")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_preview(df: DataFrame, mode: str = "append", trigger: dict | None = None, rows: int = 20,
                  sink: str = "console", name: str | None = None, show: Callable[[str], object] = print,
                  record: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Show ``rows`` rows of each batch untruncated, or keep all rows in an in-memory table.

    ``show`` gets the batch's first rows by its first column as text.  Only those
    reach the driver; Spark's own console sink would collect the whole batch.
    ``record`` gets the whole batch before.
    """
    def show_batch(batch: DataFrame, batch_id: int) -> None:
        if record:
            batch.persist()
            record(batch, batch_id)
        # Sorting reads every partition: a windowed stream fails if one is left out.
        first = batch.orderBy(batch.columns[0]).limit(rows)
        show(f"{name or 'batch'} {batch_id}\n{first.toPandas().to_string()}")
        batch.unpersist()
    writer = df.writeStream.outputMode(mode)
    writer = writer.foreachBatch(show_batch) if sink == "console" else writer.format(sink)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


# Versioned snapshot tables ---------------------------------------------------

VERSION = "version="
KEPT_VERSIONS = 3  # for readers that have just opened one


def read_snapshot(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of a snapshot table (below ``before`` if given)."""
    versions = [v for v in folders.numbered(spark, table_path, VERSION) if before is None or v < before]
    return spark.read.parquet(os.path.join(table_path, f"{VERSION}{versions[-1]}")) if versions else None


def container_state_updates(envelope: DataFrame, stage_model: DataFrame) -> DataFrame:
    """Per-container lifecycle state as a streaming aggregate (emit changed containers)."""
    state = lifecycle.container_state(parse_events(envelope), stage_model)
    return state.select(*lifecycle.STATE_COLUMNS)


def start_container_state(envelope: DataFrame, stage_model: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the container state table current: upsert changed containers by container_id.

    The aggregate's state lives in the state store (checkpointed); each batch
    emits the full current row of every container it touched, which takes the place
    of that container's row.  Rows of other containers, such as those delivered long
    ago, are not touched.
    """
    return stream_to_table(container_state_updates(envelope, stage_model), changes.changes_writer(table_path, ["container_id"]),
                           checkpoint, trigger, mode="update")


def start_live_buffer(envelope: DataFrame, table_path: str, checkpoint: str, n: int = 3000,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest ``n`` messages (parsed, duplicates included) as a snapshot table.

    Versions that this run wrote go when ``KEPT_VERSIONS`` newer ones are there.
    """
    own = folders.OwnFolders()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_snapshot(spark, table_path, before=batch_id)
        rows = tower.live_window(batch, n) if current is None else tower.append_and_retain(current, batch, n)
        own.publish(rows, os.path.join(table_path, f"{VERSION}{batch_id}"))
        own.remove(spark, lambda path: path not in own.paths[-KEPT_VERSIONS:])
    writer = (parse_events(envelope).writeStream.outputMode("append")
              .foreachBatch(refresh).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_archive(envelope: DataFrame, table_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Archive the topic unchanged, partitioned by the broker's UTC date."""
    raw = envelope.select(*[f.name for f in model.ENVELOPE_SCHEMA.fields],
                          utc_date(F.col("timestamp")).alias("ingest_date"))
    writer = (raw.writeStream.format("parquet").outputMode("append").partitionBy("ingest_date")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def hourly_distinct_stream(envelope: DataFrame, lateness: str = "3 days", lg_config_k: int = 16) -> DataFrame:
    """Events and HyperLogLog distinct containers per event-time hour and stage."""
    events = (parse_events(envelope)
              .where(F.col("event_time").isNotNull() & F.col("container_id").isNotNull())
              .withWatermark("event_time", lateness))
    agg = events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("container_id", lg_config_k).alias("_sketch"),
    )
    return agg.select(F.col("w.start").alias("hour_start"), "event_type", "events",
                      F.hll_sketch_estimate("_sketch").alias("containers_estimate"))


def start_hourly_distinct(envelope: DataFrame, table_path: str, checkpoint: str, lateness: str = "3 days",
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly distinct-container counts, re-emitting changed hours (update mode)."""
    return stream_to_table(hourly_distinct_stream(envelope, lateness), changes.changes_writer(table_path, HOURLY_KEYS),
                           checkpoint, trigger, mode="update")


def run_processor(spark: SparkSession, source: str, root: str, checkpoints: str, fmt: str = "parquet",
                  options: dict | None = None, trigger: dict | None = None, previews: Iterable[str] = (),
                  show: Callable[[str], object] = print,
                  record_flow: Callable[[DataFrame, int], None] | None = None) -> list[StreamingQuery]:
    """Start the event processor: every table the topic feeds, each message decoded once.

    One query stores the enriched events; the four per-event KPI tables and the
    windowed flow table, which keeps its window bounds, follow that table as
    streams of their own and read only the columns they need.  ``previews``
    names the tables to show as well (``enriched_events``, ``flow_kpis`` or a
    per-event KPI table); ``streaming.run_report`` counts their rows.  ``record_flow``
    gets all rows of each batch of the flow preview, which shows a window again
    whenever it changes.  With a trigger that ends, the enriched events are
    complete before the others start.  Returns the started queries;
    ``await_any`` blocks until one of them ends.
    """
    table = os.path.join(root, "enriched_events")
    queries = [start_enriched_table(message_stream(spark, source, fmt, options), table,
                                    os.path.join(checkpoints, "enriched_events"), trigger)]
    if trigger and "processingTime" not in trigger:
        queries[0].awaitTermination()
    events = read_enriched_stream(spark, table)
    outputs = {name: projection(events) for name, projection in KPI_PROJECTIONS.items()}
    outputs["flow_kpis"] = flow_windows(events)
    for name, rows in outputs.items():
        queries.append(stream_to_table(rows, sinks.batch_partition_writer(os.path.join(root, name)),
                                       os.path.join(checkpoints, name), trigger, drop=("kpi_category",)))
    outputs["enriched_events"] = events
    for name in previews:
        every = trigger or {"processingTime": "5 seconds" if name == "enriched_events" else "10 seconds"}
        is_flow, rows = name == "flow_kpis", outputs[name].observe(f"preview_{name}", F.count(F.lit(1)).alias("rows"))
        queries.append(start_preview(rows, "update" if is_flow else "append", every, name=f"preview_{name}", show=show,
                                     record=record_flow if is_flow else None))
    return queries


def await_any(spark: SparkSession) -> None:
    """Block until any active streaming query of the session ends (or fails)."""
    spark.streams.awaitAnyTermination()
