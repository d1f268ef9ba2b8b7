"""Container events built from the terminal system's movement export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import movements as mv
from quayside.plans.inputs import movements
from quayside.session import new_run_dir
from quayside.sources.publish import encode_events, publish


def derive_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movement row: event category, delay hours and delayed flag derived from stage, hours and status."""
    return mv.derive_event_fields(movements(spark, data_dir))


def assign_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movement: sequence id in time order and CONT_ name in order of first appearance."""
    return mv.assign_identifiers(movements(spark, data_dir)).select(
        "movement_id", "unit_number", "sequence_id", "container_id")


def build_events_from_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full container events built from the movement export, ready to publish or analyse."""
    return mv.build_events_from_movements(movements(spark, data_dir))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events built from the export as files of (key, value) messages; returns what was sent."""
    folder = os.path.join(new_run_dir(spark, "publish_events"), "messages")
    messages = encode_events(mv.build_events_from_movements(movements(spark, data_dir)))
    publish(messages, "parquet", {"path": folder})
    return spark.read.schema(messages.schema).parquet(folder)
