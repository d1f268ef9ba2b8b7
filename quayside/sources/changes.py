"""Tables that are fed with changes, batch by batch, and merged when they are read.

A batch adds a folder with just its own rows.  After every ``merge_every`` batches
all rows are merged and stored anew, and readers start from there: they see one
merged folder and at most that many batches.  A batch costs what it changed,
whatever the table holds.

How rows merge is up to the table.  Most hold the latest row per key.  Others give
a function that joins rows of several batches, such as the parts of one alert.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import folders
from quayside.sources.sinks import BATCH_COLUMN, batch_path

MERGED = "_merged"  # hidden from readers of the batches
UP_TO = "up_to="
MERGE_EVERY = 50


def _merged_path(table_path: str, batch_id: int) -> str:
    return os.path.join(table_path, MERGED, f"{UP_TO}{batch_id}")


def _stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The rows of the last merge and of the batches since; None if no batch has been stored."""
    merged = folders.numbered(spark, os.path.join(table_path, MERGED), UP_TO)[-1:]
    new = [n for n in folders.numbered(spark, table_path, f"{BATCH_COLUMN}=") if n > max(merged, default=-1)]
    parts = [spark.read.parquet(_merged_path(table_path, n)) for n in merged]
    if new:
        parts.append(spark.read.option("basePath", table_path).parquet(*[batch_path(table_path, n) for n in new]))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)


def _latest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps the latest row per key, with its batch."""
    def latest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), BATCH_COLUMN).alias("row"))
        return last.select("row.*")
    return latest


def read_stored(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The rows as they are stored, not merged.  A table that no batch has reached yet is empty, with the columns of ``schema``."""
    rows = _stored(spark, table_path)
    return spark.createDataFrame([], schema) if rows is None else rows.drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, table_path: str, keys: list[str], schema=None) -> DataFrame:
    """The latest row per key.  A table that no batch has reached yet is empty, with the columns of ``schema``."""
    rows = _stored(spark, table_path)
    return spark.createDataFrame([], schema) if rows is None else _latest(keys)(rows).drop(BATCH_COLUMN)


def changes_writer(table_path: str, keys: list[str], merge_every: int = MERGE_EVERY):
    """A micro-batch writer (df, batch_id) of changed rows, one per key at most."""
    return merging_writer(table_path, _latest(keys), merge_every)


def merging_writer(table_path: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
    """A micro-batch writer (df, batch_id) of rows that ``merge`` joins with those of earlier batches.

    After a merge, batches and merges that this writer stored itself are removed one
    merge later, when readers have moved on.
    """
    own = folders.OwnFolders()

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        own.publish(df, batch_path(table_path, batch_id))
        if (batch_id + 1) % merge_every == 0:
            own.publish(merge(_stored(spark, table_path)), _merged_path(table_path, batch_id))
            own.remove(spark, lambda path: int(path.rsplit("=", 1)[1]) < batch_id - merge_every)
    return write
