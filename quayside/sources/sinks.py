"""Table sinks for batch and micro-batch writes.

Stored KPI tables are append-only.  A micro-batch is written to its own
``batch_id=<n>`` partition, which appears once it is complete.  A batch that
Structured Streaming replays after a failure finds its partition there and adds no
rows twice; readers see the union of all batch partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import folders

BATCH_COLUMN = "batch_id"


def batch_path(table_path: str, batch_id: int) -> str:
    return os.path.join(table_path, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch to its own partition; a replay leaves it as it is."""
    folders.publish(df, batch_path(table_path, batch_id))


def read_batches(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch`` (the batch column dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.option("basePath", table_path).parquet(table_path)
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table over JDBC (credentials come from the caller)."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def parquet_table_writer(root: str):
    """A writer (df, table_name) -> None of new Parquet tables under ``root``.

    A table that exists is left as it is and raises an error; recompute into a
    new root and point readers at it.
    """
    def write(df: DataFrame, table: str) -> None:
        df.write.parquet(os.path.join(root, table))
    return write


def jdbc_table_writer(url: str, properties: dict | None = None):
    """A writer (df, table_name) -> None that appends to database tables over JDBC."""
    def write(df: DataFrame, table: str) -> None:
        jdbc_append(df, url, table, properties)
    return write


def batch_partition_writer(table_path: str):
    """A micro-batch writer (df, batch_id) that gives each batch a partition of its own (exactly once)."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table_path, batch_id)
    return write


def jdbc_batch_writer(url: str, table: str, properties: dict | None = None):
    """A micro-batch writer (df, batch_id) that appends to a database table (at least once).

    A batch replayed after a failure is appended again; readers that need
    exactly-once rows use ``batch_partition_writer`` instead.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        jdbc_append(df, url, table, properties)
    return write
