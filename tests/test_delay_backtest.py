"""The delay backtest: what it learns from, and how well it predicts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quayside import model
from quayside.operators import delay_backtest as B
from quayside.sources import tables
from quayside.sources.messages import read_parsed_events

from events import BASE_TIME, event, parsed_frame


@pytest.fixture(scope="module")
def stage_model(spark, sf_dir):
    return tables.read_stage_model(spark, sf_dir)


def backtest(parsed, stage_model):
    older, newest = B.split_by_time(B.outcomes(parsed, stage_model))
    return B.predict(newest, B.train(older, stage_model), stage_model)


def test_outcomes_of_the_last_week_are_not_learned(spark, sf_dir, stage_model):
    parsed = read_parsed_events(spark, tables.table_path(sf_dir, "container_messages"))
    predictions = backtest(parsed, stage_model).cache()
    newest = parsed.where(F.col("status").isin(*model.STATUSES)).select(F.max("event_time")).first()[0]
    late = F.col("event_time") > F.lit(newest) - F.expr("INTERVAL 7 DAYS")
    other = parsed.withColumn("status", F.when(late & F.col("status").isin(*model.STATUSES), "DELAYED").otherwise(F.col("status")))
    changed = backtest(other, stage_model)
    both = predictions.join(changed.select("msg_partition", "msg_offset", F.col("delay_probability").alias("again")), ["msg_partition", "msg_offset"])
    assert both.where(F.abs(F.col("again") - F.col("delay_probability")) > 1e-12).count() == 0
    assert both.count() == predictions.count() == parsed.where(late & F.col("status").isin(*model.STATUSES)).join(
        stage_model, F.col("event_type") == F.col("stage")).count()
    total = B.prediction_errors(predictions).where("event_type IS NULL").first()
    assert total.events == predictions.count() and total.model_error <= 1.05 * total.stage_share_error


def test_without_older_events_the_rules_decide(spark, stage_model):
    rows = [event(msg_offset=i, event_type=s, event_time=BASE_TIME + dt.timedelta(hours=i), status="HOLD") for i, s in enumerate(model.STAGES)]
    found = backtest(parsed_frame(spark, rows), stage_model).collect()
    base = {r.stage: r.base_delay_probability for r in stage_model.collect()}
    assert {r.event_type: r.delay_probability for r in found} == base
    assert backtest(parsed_frame(spark, []), stage_model).collect() == []


def test_job_stores_model_and_errors(spark, small_dir, monkeypatch, tmp_path):
    from quayside.plans import report_jobs
    monkeypatch.setattr(report_jobs, "new_run_dir", lambda spark, job: str(tmp_path / job))
    report_jobs.backtest_delay_prediction(spark, small_dir)
    stored = tmp_path / "backtest_delay_prediction"
    assert sorted(os.listdir(stored)) == ["errors", "model"]
    assert spark.read.schema(B.MODEL_SCHEMA).parquet(str(stored / "model")).count() == len(model.STAGES)
