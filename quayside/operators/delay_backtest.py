"""Predict delays of the newest events with a model of the older ones, and judge the predictions.

The model is one row per stage: the logistic curve of delay against port pressure
where it can be fitted, and the share of delayed events.  It is stored as a table, so
that other jobs can load it and predict with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import model
from quayside.operators.delay_model import fit_delay_model
from quayside.operators.lifecycle import with_delay_probability
from quayside.session import checkpoint_root

MODEL_SCHEMA = "event_type string, intercept double, slope double, delayed_share double, overall_share double"


def outcomes(parsed: DataFrame, stage_model: DataFrame) -> DataFrame:
    """Events of known stages and outcomes, stored once; what the model may know of each, and whether it was delayed."""
    stages = stage_model.select(F.col("stage").alias("event_type"))
    rows = parsed.where(F.col("event_time").isNotNull() & F.col("status").isin(*model.STATUSES)).join(stages, "event_type")
    checkpoint_root(parsed.sparkSession)
    return rows.select("msg_partition", "msg_offset", "event_type", "event_time", "system_pressure", "status").checkpoint(eager=True)


def split_by_time(events: DataFrame, newest: dt.timedelta = dt.timedelta(days=7)) -> tuple[DataFrame, DataFrame]:
    """The events up to ``newest`` before the last one, for training, and those after that, for the test."""
    cut = events.select(F.max("event_time") - newest).scalar()
    return events.where(F.col("event_time") <= cut), events.where(F.col("event_time") > cut)


def train(events: DataFrame, stage_model: DataFrame) -> DataFrame:
    """The delay model of ``events``, with a row for each stage of the flow."""
    delayed = F.avg((F.col("status") == model.DELAYED).cast("int"))
    shares = events.groupBy("event_type").agg(delayed.alias("delayed_share"))
    curves = fit_delay_model(events, stage_model).select("event_type", "intercept", "slope")
    stages = stage_model.select(F.col("stage").alias("event_type"))
    return (stages.join(curves, "event_type", "left").join(shares, "event_type", "left")
            .withColumn("overall_share", events.select(delayed).scalar())
            .select("event_type", "intercept", "slope", "delayed_share", "overall_share"))


def predict(events: DataFrame, trained: DataFrame, stage_model: DataFrame) -> DataFrame:
    """``events`` with delay_probability by the model, and stage_share and rule_probability to compare it with.

    Without a pressure or a fitted curve the stage's share of delayed events stands
    in, then that of all stages, then the probability by the flow's rules.
    """
    curve = 1 / (1 + F.exp(-(F.col("intercept") + F.col("slope") * F.col("system_pressure") / 100)))
    rows = with_delay_probability(events, stage_model).join(trained, "event_type")
    share = F.coalesce("delayed_share", "overall_share", "base_delay_probability")
    return rows.select(
        "msg_partition", "msg_offset", "event_type", "event_time", (F.col("status") == model.DELAYED).alias("delayed"),
        F.coalesce(curve, share).alias("delay_probability"), share.alias("stage_share"),
        F.coalesce("effective_delay_probability", "base_delay_probability").alias("rule_probability"))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Mean squared error (event_type NULL: of all stages) of the model, the stage shares and the flow's rules."""
    def error(column: str):
        return F.avg((F.col(column) - F.col("delayed").cast("int")) ** 2)
    return predictions.rollup("event_type").agg(
        F.count(F.lit(1)).alias("events"), error("delay_probability").alias("model_error"),
        error("stage_share").alias("stage_share_error"), error("rule_probability").alias("rule_error")).where("events > 0")
