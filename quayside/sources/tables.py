"""Stored tables: where each lives in a data folder, and how to read it.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Every reader declares its schema, so a scan reads only
the columns a query keeps and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import model

# Largest dimension that is shipped whole to every task.  The stage model and
# the status rules are a handful of rows; anything bigger is joined by shuffle.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terminal system's movement export."""
    return spark.read.schema(model.MOVEMENT_SCHEMA).parquet(table_path(data_dir, "container_movements"))


def read_stage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage flow: stage, step, planned-hour range, base delay probability."""
    return spark.read.schema(model.STAGE_MODEL_SCHEMA).parquet(table_path(data_dir, "stage_model"))


def read_status_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage outcomes: extra-hour range and allowed failure reasons per status."""
    return spark.read.schema(model.STATUS_RULES_SCHEMA).parquet(table_path(data_dir, "status_rules"))


def estimated_bytes(df: DataFrame) -> int:
    """The planner's size estimate of a DataFrame (from file sizes; no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def dimension(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a dimension for broadcast when its estimated size is within ``max_bytes``.

    The estimate comes from the planner (file sizes), so the check costs no
    job; a table over the bound is left to the planner and AQE, which then
    join it by shuffle.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
