"""Container lifecycle jobs over the stored event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import journeys, lifecycle
from quayside.plans.inputs import messages, parsed, stage_model


def container_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container: step reached, delivered, attributes of its latest event, last event time."""
    state = lifecycle.container_state(parsed(spark, data_dir), stage_model(spark, data_dir))
    return state.select(*lifecycle.STATE_COLUMNS)


def next_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container: the stage it should reach next, NULL once delivered."""
    stages = stage_model(spark, data_dir)
    return lifecycle.next_stage(lifecycle.container_state(parsed(spark, data_dir), stages), stages)


def stalled_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undelivered containers idle 48 hours or more before the newest event, with their next stage."""
    return lifecycle.stalled_containers(parsed(spark, data_dir), stage_model(spark, data_dir), 48.0)


def port_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container: port pressure implied at its first event (2.5 per container seen so far, capped at 100)."""
    return lifecycle.port_pressure(parsed(spark, data_dir))


def delay_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event of a known stage: base, adjusted and effective delay probability at its pressure."""
    return lifecycle.delay_probability(parsed(spark, data_dir), stage_model(spark, data_dir))


def stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: previous event time, expected time from this stage's hours, and the slack."""
    return lifecycle.stage_timeline(parsed(spark, data_dir))


def audit_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle faults per event: wrong first stage, skipped, repeated or reversed stage, after delivery, changed attributes."""
    return lifecycle.audit_lifecycle(parsed(spark, data_dir), stage_model(spark, data_dir))


def container_journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container: first and last event, events, stages reached, delivery, total delay, time in port."""
    return lifecycle.container_journey_summary(parsed(spark, data_dir), stage_model(spark, data_dir))


def top_delayed_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 containers with the most total delay hours."""
    journeys = lifecycle.container_journey_summary(parsed(spark, data_dir), stage_model(spark, data_dir))
    return lifecycle.top_delayed_containers(journeys, 20)


def customs_clearance_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container: hours from customs submission to clearance, inspection, delay taken in customs."""
    return lifecycle.customs_clearance_times(parsed(spark, data_dir))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How containers move from stage to stage: how often, how long it takes, and which moves leave the plan."""
    return journeys.stage_transitions(journeys.distinct_moves(messages(spark, data_dir)), stage_model(spark, data_dir))


def common_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole journey up to delivery, its share of all journeys and its mean hours."""
    return journeys.common_journeys(journeys.distinct_moves(messages(spark, data_dir)), stage_model(spark, data_dir))


def delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container under way: the hours it still needs by observed stage times, and whether it is overdue."""
    return journeys.delivery_forecast(parsed(spark, data_dir), stage_model(spark, data_dir))
