"""Batch jobs over the whole event history: parsing, enrichment and KPI tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; nothing runs
until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import kpis
from quayside.plans.inputs import enriched, parsed


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into its broker position and 17 typed event fields."""
    return parsed(spark, data_dir)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed event with the eight per-event features."""
    return enriched(spark, data_dir)


def flow_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow indicators per 1-minute event-time window and stage."""
    return kpis.flow_kpis(enriched(spark, data_dir), "1 minute")


def daily_stage_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow indicators per UTC day and stage."""
    return kpis.flow_kpis(enriched(spark, data_dir), "1 day")


def bottleneck_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, unreadable ones included: local bottleneck flag, bottleneck score, zone pressure index."""
    return kpis.bottleneck_kpis(enriched(spark, data_dir))


def customs_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customs event: delay flag, inspection pressure, manual review, risk tier, clearance efficiency, high-risk cargo."""
    return kpis.customs_kpis(enriched(spark, data_dir))


def congestion_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: zone pressure score, delay congestion score, bottleneck rate, congestion trend, heat score."""
    return kpis.congestion_kpis(enriched(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: executive risk index, port health, stability, alert level, priority queue, summary label."""
    return kpis.executive_kpis(enriched(spark, data_dir))


def priority_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 events that need attention first, by executive risk index."""
    return kpis.priority_worklist(enriched(spark, data_dir), 100)
