"""Landing and backfill jobs that write tables.

``ingest_event_table`` lands the topic as a typed event table partitioned by
event date, one row per distinct readable message, and quarantines unreadable
messages with their whole envelope.  ``backfill_kpi_tables`` recomputes the five
KPI tables over the whole history and loads them through a table writer (the
reporting database over JDBC, or Parquet tables).

The registered job functions write under a fresh folder of the shared
checkpoint root and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import model
from quayside.functions.features import enrich
from quayside.functions.timecols import utc_date
from quayside.operators import kpis
from quayside.session import new_run_dir
from quayside.sources import sinks, tables
from quayside.sources.messages import decoded_objects, is_one_object, is_readable, parse_events, read_messages

EVENT_TABLE_COLUMNS = ["msg_partition", "msg_offset", "msg_timestamp", "copies", "event_date",
                       *model.EVENT_FIELDS]


def distinct_readable_events(messages: DataFrame) -> DataFrame:
    """One row per distinct readable value, placed at its earliest copy, with its copy count.

    Copies are grouped by their raw value, so each distinct one is decoded once and
    no decoded field is shuffled.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    distinct = messages.groupBy("value").agg(first, F.count(F.lit(1)).alias("copies")).select("first.*", "value", "copies")
    return parse_events(distinct, keep=("copies",)).where(is_readable()).withColumn("event_date", utc_date(F.col("event_time")))


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value gives no event field at all, with their envelope.

    A message whose sequence_id decodes is readable, so a one-field decode
    first sets those aside; only the few messages without one are decoded in
    full to decide.
    """
    probe = decoded_objects(F.col("value"), "struct<sequence_id:bigint>")
    readable = is_one_object(probe) & F.get(probe, F.lit(0))["sequence_id"].isNotNull()
    decoded = parse_events(messages.where(~readable), keep=("key", "value"))
    return decoded.where(~is_readable()).select(
        "key", "value", F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"),
        F.col("msg_timestamp").alias("timestamp"))


def ingest_events(spark: SparkSession, messages_path: str, table_path: str, quarantine_path: str) -> None:
    """Write the event table (partitioned by event_date) and the quarantine.

    Both go to new folders: a table that exists is left as it is and raises an
    error, so no run adds rows twice or removes what another one stored.
    """
    messages = read_messages(spark, messages_path)
    # Rebalancing on the partition column lets AQE gather each date's rows and
    # split large dates evenly, so the table gets a few well-sized files per
    # date instead of one small file per task and date.
    (distinct_readable_events(messages).select(*EVENT_TABLE_COLUMNS)
     .hint("rebalance", "event_date")
     .write.partitionBy("event_date").parquet(table_path))
    (quarantined_messages(messages)
     .write.parquet(quarantine_path))


EVENT_TABLE_SCHEMA = T.StructType(
    [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
     T.StructField("msg_timestamp", T.TimestampType()), T.StructField("copies", T.LongType()),
     T.StructField("event_date", T.DateType()), *model.EVENT_SCHEMA.fields])


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored event table; one without rows has the same columns."""
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table_path).select(*EVENT_TABLE_COLUMNS)


def ingest_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the folder's topic copy as an event table and return the table."""
    run = new_run_dir(spark, "ingest_event_table")
    table, quarantine = os.path.join(run, "events"), os.path.join(run, "quarantine")
    ingest_events(spark, tables.table_path(data_dir, "container_messages"), table, quarantine)
    return read_event_table(spark, table)


KPI_TABLES = ("flow_kpis", "bottleneck_kpis", "customs_kpis", "congestion_kpis", "executive_kpis")


def kpi_tables(enriched: DataFrame, flow_width: str = "1 minute") -> dict[str, DataFrame]:
    """The five KPI tables as stored: labels and window bounds dropped."""
    return {
        "flow_kpis": kpis.sink_projection(kpis.flow_kpis(enriched, flow_width)),
        "bottleneck_kpis": kpis.sink_projection(kpis.bottleneck_kpis(enriched)),
        "customs_kpis": kpis.sink_projection(kpis.customs_kpis(enriched)),
        "congestion_kpis": kpis.sink_projection(kpis.congestion_kpis(enriched)),
        "executive_kpis": kpis.sink_projection(kpis.executive_kpis(enriched)),
    }


def backfill(spark: SparkSession, messages_path: str, staging_path: str, write_table) -> None:
    """Recompute the five KPI tables over the whole topic history and load them.

    The topic is decoded and enriched once into a staging table; the five
    tables are then computed from that stored table, so the JSON is not
    decoded five times and a lost executor recomputes from the staged files.
    The staging folder must be new.
    """
    enrich(parse_events(read_messages(spark, messages_path))).write.parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    for name, df in kpi_tables(staged).items():
        write_table(df, name)


def backfill_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five KPI tables as Parquet tables; returns (table, rows) loaded."""
    run = new_run_dir(spark, "backfill_kpi_tables")
    out = os.path.join(run, "tables")
    backfill(spark, tables.table_path(data_dir, "container_messages"), os.path.join(run, "staging"),
             sinks.parquet_table_writer(out))
    counts = [spark.read.parquet(os.path.join(out, t)).groupBy().count()
              .select(F.lit(t).alias("table"), F.col("count").alias("rows")) for t in KPI_TABLES]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
