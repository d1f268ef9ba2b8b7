"""Inputs shared by the batch jobs: parsed and enriched events of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.features import enrich
from quayside.sources import tables
from quayside.sources.messages import read_messages, read_parsed_events


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's copy of the topic, not decoded."""
    return read_messages(spark, tables.table_path(data_dir, "container_messages"))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message of the folder, decoded (retries and junk included)."""
    return read_parsed_events(spark, tables.table_path(data_dir, "container_messages"))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events with the eight per-event features."""
    return enrich(parsed(spark, data_dir))


def stage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage model, marked for broadcast once its size is checked."""
    return tables.dimension(tables.read_stage_model(spark, data_dir))


def status_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.dimension(tables.read_status_rules(spark, data_dir))


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_movements(spark, data_dir)
