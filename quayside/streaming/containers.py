"""Streams that follow each container: alerts that open and close, and containers that fall silent.

What is known of a container is kept in a table from one micro-batch to the next:
its alerts, or the stretches of time in which it moved.  A micro-batch stores what
its own messages tell, and ``sources.changes`` joins that with what earlier ones
stored, so a restart from the checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import model
from quayside.functions import scores
from quayside.functions.features import enrich
from quayside.sources import changes
from quayside.sources.messages import parse_events
from quayside.streaming.pipeline import stream_to_table

FOLLOWED = ["msg_partition", "container_id"]
ALERT_SCHEMA = ("msg_partition int, container_id string, opened_offset long, opened_at timestamp, closed_at timestamp, "
                "critical_events long, peak_risk_index double")
OFFSETS = 1_000_000  # messages of a partition that are joined first, so that no task sorts all messages of a busy container


def alert_parts(envelope: DataFrame) -> DataFrame:
    """Each message of a container as part of an alert: a critical one as an open alert, another as the end of one."""
    executive = scores.executive_alert_level(F.col("delay_hours"), F.col("system_pressure"), F.col("risk_score"))
    index = scores.executive_risk_index(F.col("delay_hours"), F.col("system_pressure"), F.col("risk_score"))
    levels = enrich(parse_events(envelope)).where(F.col("container_id").isNotNull()).withColumn("critical", executive == "CRITICAL")
    return levels.select(
        *FOLLOWED, F.col("msg_offset").alias("opened_offset"), F.col("msg_timestamp").alias("opened_at"),
        F.when(~F.col("critical"), F.col("msg_timestamp")).alias("closed_at"), F.col("critical").cast("long").alias("critical_events"),
        F.when(F.col("critical"), index).alias("peak_risk_index"))


def joined_alerts(parts: DataFrame, *within: str) -> DataFrame:
    """Parts of alerts, in offset order, made whole: an alert takes in what follows until a part closes it.

    An end without an alert before it stays only if it comes first: it may close an
    alert of earlier messages.
    """
    by = [*FOLLOWED, *within]
    in_order = Window.partitionBy(*by).orderBy("opened_offset")
    parts = parts.withColumn("after_end", F.lag(F.col("closed_at").isNotNull()).over(in_order))
    parts = parts.where((F.col("critical_events") > 0) | F.col("after_end").isNull() | ~F.col("after_end"))
    parts = parts.withColumn("alert", F.count_if("after_end").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy(*by, "alert").agg(
        F.min("opened_offset").alias("opened_offset"), F.min_by("opened_at", "opened_offset").alias("opened_at"),
        F.max("closed_at").alias("closed_at"), F.sum("critical_events").alias("critical_events"),
        F.max("peak_risk_index").alias("peak_risk_index")).drop("alert", *within)


def whole_alerts(parts: DataFrame) -> DataFrame:
    """The alerts that all parts stored so far make up."""
    return joined_alerts(parts).where("critical_events > 0")


def start_container_alerts(envelope: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of alerts: one opens with a container's first critical message and closes with the next that isn't.

    Each partition of the topic is followed on its own, in offset order; late and
    retried messages count where they arrive.  ``read_alerts`` reads the table.
    """
    store = changes.merging_writer(table_path, whole_alerts)

    def write(parts: DataFrame, batch_id: int) -> None:
        store(joined_alerts(parts.withColumn("offsets", F.floor(F.col("opened_offset") / OFFSETS)), "offsets"), batch_id)
    return stream_to_table(alert_parts(envelope), write, checkpoint, trigger)


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per alert; ``closed_at`` is NULL while it is open."""
    return whole_alerts(changes.read_stored(spark, table_path, ALERT_SCHEMA)).select(
        *FOLLOWED, "opened_offset", "opened_at", "closed_at", "critical_events", "peak_risk_index")


# Silent containers: what is kept of a container are the stretches in which its events
# lie less than the idle time apart.  Whatever arrives late, stretches only grow and join.
# The latest event of a stretch, by event time and then by arrival, speaks for its end.
STRETCH_SCHEMA = ("container_id string, start timestamp, delivered timestamp, "
                  "last struct<at timestamp, received timestamp, partition int, offset long, stage string>")


def as_stretch(rows: GroupedData) -> DataFrame:
    """One stretch from each group of events or stretches."""
    return rows.agg(F.min("start").alias("start"), F.min("delivered").alias("delivered"), F.max("last").alias("last"))


def joined_stretches(stretches: DataFrame, idle: dt.timedelta) -> DataFrame:
    """Stretches of each container, with those less than ``idle`` apart made one."""
    in_order = Window.partitionBy("container_id").orderBy("start")
    before = F.max("last.at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.withColumn("after_silence", F.col("start") - before >= F.lit(idle))
    stretches = stretches.withColumn("stretch", F.count_if("after_silence").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return as_stretch(stretches.groupBy("container_id", "stretch")).drop("stretch")


def start_silent_containers(envelope: DataFrame, table_path: str, checkpoint: str, idle: dt.timedelta = dt.timedelta(hours=48),
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep a table from which ``read_silences`` tells which containers fell silent, and when they moved again."""
    events = parse_events(envelope).where(F.col("container_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "container_id", F.col("event_time").alias("start"), F.when(F.col("event_type") == model.DELIVERED, F.col("event_time")).alias("delivered"),
        F.struct(F.col("event_time").alias("at"), F.col("msg_timestamp").alias("received"), F.col("msg_partition").alias("partition"),
                 F.col("msg_offset").alias("offset"), F.col("event_type").alias("stage")).alias("last"))
    store = changes.merging_writer(table_path, lambda stretches: joined_stretches(stretches, idle))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Events in one window of the idle time lie less than that apart.
        window = F.window("start", f"{idle // dt.timedelta(microseconds=1)} microseconds")
        store(as_stretch(batch.groupBy("container_id", window)).drop("window"), batch_id)
    return stream_to_table(events, write, checkpoint, trigger)


def read_silences(spark: SparkSession, table_path: str, idle: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """One row per silence of at least ``idle`` before delivery; ``moved_at`` is NULL while it lasts.

    A silence that nothing has ended is judged by the newest event of any container, so
    it shows as soon as event time passes its limit.
    """
    stored = changes.read_stored(spark, table_path, STRETCH_SCHEMA)
    newest = stored.select(F.max("last.at")).scalar()
    container = Window.partitionBy("container_id")
    silences = joined_stretches(stored, idle).select(
        "container_id", F.col("last.at").alias("silent_since"), F.nullif("last.stage", F.lit("")).alias("last_stage"),
        F.lead("start").over(container.orderBy("start")).alias("moved_at"), F.min("delivered").over(container).alias("delivered"))
    lasting = F.col("moved_at").isNotNull() | (newest - F.col("silent_since") >= F.lit(idle))
    on_its_way = F.col("delivered").isNull() | (F.col("silent_since") < F.col("delivered"))
    return silences.where(lasting & on_its_way).drop("delivered")
