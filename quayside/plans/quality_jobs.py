"""Data-quality jobs: rule checks, retries, lateness and export-file audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import quality
from quayside.plans.inputs import movements, parsed, stage_model, status_rules
from quayside.sources import tables
from quayside.sources.messages import read_messages


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken rule of every decoded message: unreadable, missing, out of domain, inconsistent."""
    return quality.validate_events(parsed(spark, data_dir), stage_model(spark, data_dir),
                                   status_rules(spark, data_dir))


def validate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken rule of the movement export, and each movement loaded more than once."""
    return quality.validate_movements(movements(spark, data_dir), stage_model(spark, data_dir),
                                      status_rules(spark, data_dir))


def movement_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, distinct movements, repeated loads, missing units, late rows, time span."""
    return quality.movement_file_audit(movements(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that reached the broker more than a minute after their event time, with the lateness."""
    return quality.late_arrivals(parsed(spark, data_dir), 60.0)


def deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct non-empty message value: copies, earliest copy, first and last arrival."""
    return quality.deduplicate_messages(read_messages(spark, tables.table_path(data_dir, "container_messages")))


def message_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the topic's messages carry, with which types and since when, to notice changes at the producer."""
    return quality.message_field_inventory(read_messages(spark, tables.table_path(data_dir, "container_messages")))
