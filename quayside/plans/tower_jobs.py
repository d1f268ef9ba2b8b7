"""Control-tower figures over the stored event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import tower
from quayside.plans.inputs import parsed


def live_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 300 messages by arrival: the rows every live card is computed on."""
    return tower.live_window(parsed(spark, data_dir), 300)


def previous_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest 300 of the newest 600 messages: the baseline for the cards' deltas."""
    return tower.previous_window(parsed(spark, data_dir), 300)


def live_container_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct containers in the live window (all, delivered, delayed or held, failed), failure rate, mean pressure."""
    return tower.live_container_counts(parsed(spark, data_dir), 300)


def window_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live minus previous window: failed containers and mean pressure, with worsening flags."""
    return tower.window_deltas(parsed(spark, data_dir), 300)


def control_tower_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline cards as (position, title, formatted value)."""
    return tower.control_tower_cards(parsed(spark, data_dir), 300)


def events_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per stage over the whole history."""
    return tower.events_by_stage(parsed(spark, data_dir))


def shipping_line_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per shipping line and each line's share of all events."""
    return tower.shipping_line_share(parsed(spark, data_dir))


def zone_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per zone and each zone's share of all events."""
    return tower.zone_utilization(parsed(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per status text over the whole history."""
    return tower.status_distribution(parsed(spark, data_dir))


def latest_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most recent events by event time."""
    return tower.latest_movements(parsed(spark, data_dir), 25)
