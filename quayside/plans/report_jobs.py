"""Batch reports over the whole event history, one grouped aggregate each."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import congestion, delay_backtest, delay_model, lifecycle, pressure_forecast, reports, sketches
from quayside.plans.inputs import enriched, parsed, stage_model
from quayside.session import new_run_dir
from quayside.sources.messages import is_readable
from quayside.sources.tables import dimension

log = logging.getLogger(__name__)


def daily_port_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per UTC day: events, containers, deliveries, delays, failures, bottlenecks, mean delay and pressure."""
    return reports.daily_port_summary(enriched(spark, data_dir))


def daily_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's port figures change as late messages arrive, to see when a daily report can be closed."""
    return reports.daily_report_revisions(parsed(spark, data_dir))


def customs_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of customs events: containers, manual reviews, delays, high-risk cargo, mean inspection pressure."""
    return reports.customs_risk_summary(enriched(spark, data_dir))


def executive_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, containers and P1 events per UTC day and executive alert level, for the trend report."""
    return reports.executive_alert_summary(enriched(spark, data_dir))


def bottleneck_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and stage: events, bottleneck events, bottleneck rate and mean bottleneck score."""
    return reports.bottleneck_hotspots(enriched(spark, data_dir))


def shipping_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipping line: events, containers, delays, failures, delay rate, mean delay and risk, to compare carriers."""
    return reports.shipping_line_performance(enriched(spark, data_dir))


def failure_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (status, failure reason) of readable messages: events, containers, first and last seen."""
    return reports.failure_reason_breakdown(parsed(spark, data_dir), is_readable())


def zone_daily_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and zone: events, bottleneck events, mean operational heat score, peak pressure."""
    return reports.zone_daily_congestion(enriched(spark, data_dir))


def port_pressure_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: events, mean and peak pressure, high-pressure events, delayed events."""
    return reports.port_pressure_by_hour(parsed(spark, data_dir))


def stage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage: mean planned, actual and delay hours, mean efficiency, planned hours outside the stage model."""
    return reports.stage_duration_stats(enriched(spark, data_dir), stage_model(spark, data_dir))


def observed_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed delay, failure and hold shares per stage and pressure level, beside the stage model's probability."""
    rows = lifecycle.with_delay_probability(enriched(spark, data_dir), stage_model(spark, data_dir))
    return reports.observed_delay_rates(rows)


def fit_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage: a logistic model of delay against pressure, fitted to observed outcomes."""
    return delay_model.fit_delay_model(parsed(spark, data_dir), stage_model(spark, data_dir))


def approx_distinct_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and approximate distinct containers per UTC day and stage (HyperLogLog)."""
    return sketches.approx_distinct_containers(parsed(spark, data_dir))


def stage_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delay hours per stage, for service levels."""
    return sketches.stage_delay_quantiles(parsed(spark, data_dir))


def zone_dwell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container and zone: first and last event there and the hours between, for yard planning."""
    return reports.zone_dwell_hours(parsed(spark, data_dir))


def customs_inspection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC week and shipping line: containers submitted to customs, inspected, and the inspection rate."""
    return reports.customs_inspection_rate(parsed(spark, data_dir))


def line_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipping line: containers arrived and delivered, share delivered within 72 hours, mean turnaround."""
    return reports.line_delivery_sla(parsed(spark, data_dir), 72.0)


def zone_occupancy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers present per zone and UTC hour, those that have not left included, for yard capacity planning."""
    return congestion.zone_occupancy_by_hour(parsed(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken spell of high pressure: its length, peak, and the containers and bottlenecks in it."""
    return congestion.congestion_episodes(enriched(spark, data_dir))


def backtest_delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict last week's delays from the events before; stores the model and a report of its errors."""
    run, stages = new_run_dir(spark, "backtest_delay_prediction"), stage_model(spark, data_dir)
    older, newest = delay_backtest.split_by_time(delay_backtest.outcomes(parsed(spark, data_dir), stages))
    delay_backtest.train(older, stages).write.parquet(os.path.join(run, "model"))
    trained = spark.read.schema(delay_backtest.MODEL_SCHEMA).parquet(os.path.join(run, "model"))
    predictions = delay_backtest.predict(newest, dimension(trained), stages)
    report = os.path.join(run, "errors")
    delay_backtest.prediction_errors(predictions).coalesce(1).write.parquet(report)
    log.info("delay model and its errors are in %s: %s", run, spark.read.parquet(report).where("event_type IS NULL").first())
    return predictions.drop("stage_share", "rule_probability")


def forecast_port_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast pressure per hour of the next day and the past week; stores a report of the errors beside it."""
    run = new_run_dir(spark, "forecast_port_pressure")
    pressure_forecast.forecast_port_pressure(parsed(spark, data_dir)).coalesce(1).write.parquet(os.path.join(run, "forecast"))
    forecast = spark.read.parquet(os.path.join(run, "forecast"))
    report = os.path.join(run, "errors")
    pressure_forecast.forecast_errors(forecast).coalesce(1).write.parquet(report)
    log.info("forecast and its errors are in %s: %s", run, spark.read.parquet(report).where("event_date IS NULL").first())
    return forecast.drop("day_before_pressure")
