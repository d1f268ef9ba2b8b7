"""How containers really move: transitions between stages, whole journeys, forecast of delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import model
from quayside.functions.timecols import MICROS_PER_HOUR
from quayside.operators.lifecycle import SEQUENCE_ORDER, stage_steps
from quayside.operators.ordering import in_ordered_buckets
from quayside.session import checkpoint_root
from quayside.sources.messages import parse_events

MOVE_FIELDS = ["container_id", "event_type", "event_time"]


def distinct_moves(messages: DataFrame) -> DataFrame:
    """Messages that say which stage a container reached and when; retried copies count once, at the earliest.

    Copies are found by a digest of the message, so its text isn't shuffled.
    """
    moves = parse_events(messages.withColumn("digest", F.unhex(F.sha2("value", 256))), keep=("digest",)).dropna(subset=MOVE_FIELDS)
    earliest = F.min(F.struct(*model.ARRIVAL_ORDER, *MOVE_FIELDS))
    return moves.groupBy("digest").agg(earliest.alias("move")).select("move.*")


def _hours(micros: Column) -> Column:
    return micros / F.lit(float(MICROS_PER_HOUR))


def stage_transitions(moves: DataFrame, stage_model: DataFrame, buckets: int | None = None) -> DataFrame:
    """How often containers go from each stage to each next one, how long it takes, and whether it is planned.

    A container's first move also counts as one from NULL, and its last as one to
    NULL.  Its moves may lie in several buckets of the order, so a container with a
    large share of all events keeps many tasks busy; each bucket's last move is
    carried over to the next.
    """
    rows = in_ordered_buckets(moves, [F.col(c) for c in ("container_id", *SEQUENCE_ORDER)], buckets)
    this = F.struct(*SEQUENCE_ORDER, "event_type")
    ends = rows.groupBy("container_id", "_bucket").agg(F.max(this).alias("last"))
    container = Window.partitionBy("container_id").orderBy("_bucket")
    ends = ends.withColumns({"before": F.lag("last").over(container), "is_final": F.lead("last").over(container).isNull()})
    previous = F.lag(this).over(Window.partitionBy("container_id", "_bucket").orderBy(*SEQUENCE_ORDER))
    steps = (rows.withColumn("previous", previous).join(ends.select("container_id", "_bucket", "before"), ["container_id", "_bucket"])
             .withColumn("previous", F.coalesce("previous", "before")))
    took = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    pairs = steps.select("container_id", F.col("previous.event_type").alias("from_stage"), F.col("event_type").alias("to_stage"),
                         took.alias("took"))
    final = ends.where("is_final").select("container_id", F.col("last.event_type").alias("from_stage"),
                                          F.lit(None).cast("string").alias("to_stage"), F.lit(None).cast("long").alias("took"))
    per_container = pairs.union(final).groupBy("from_stage", "to_stage", "container_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("took").alias("took"), F.max("took").alias("longest"))
    counts = per_container.groupBy("from_stage", "to_stage").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("containers"),
        _hours(F.sum(F.col("took").cast("decimal(38,0)")).cast("double") / F.sum("n")).alias("avg_hours"),
        _hours(F.max("longest")).alias("max_hours"))
    return _with_plan(counts, stage_model).select(
        "from_stage", "to_stage", "transitions", "containers", "avg_hours", "max_hours", "planned")


def _with_plan(counts: DataFrame, stage_model: DataFrame) -> DataFrame:
    """``counts`` with ``planned``: the first stage, each stage after the one before it, and the end after the last."""
    stages = stage_model.select("stage", "step", "is_terminal")
    known = (counts.join(stages.select(F.col("stage").alias("from_stage"), F.col("step").alias("from_step"), "is_terminal"), "from_stage", "left")
             .join(stages.select(F.col("stage").alias("to_stage"), F.col("step").alias("to_step")), "to_stage", "left"))
    planned = (F.when(F.col("from_stage").isNull(), F.col("to_step") == 0).when(F.col("to_stage").isNull(), F.col("is_terminal"))
               .otherwise(F.col("to_step") == F.col("from_step") + 1))
    return known.withColumn("planned", F.coalesce(planned, F.lit(False)))


SEPARATOR = " > "


def common_journeys(moves: DataFrame, stage_model: DataFrame) -> DataFrame:
    """Every journey from a container's first move to its first delivery, how common it is and how long it takes.

    Moves after the delivery are dropped before a container's moves are brought
    together, so what one task gathers is as long as the journey it reports.
    """
    checkpoint_root(moves.sparkSession)
    moves = moves.withColumn("at", F.struct(*SEQUENCE_ORDER)).select("container_id", "event_type", "at").checkpoint(eager=True)
    delivered = moves.where(F.col("event_type") == model.DELIVERED).groupBy("container_id").agg(F.min("at").alias("delivered"))
    travelled = moves.join(delivered, "container_id").where("at <= delivered").groupBy("container_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "event_type"))).alias("moves"))
    journey = travelled.select(
        F.array_join("moves.event_type", SEPARATOR).alias("journey"),
        (F.unix_micros(F.element_at("moves", -1)["at"]["event_time"]) - F.unix_micros(F.col("moves")[0]["at"]["event_time"])).alias("took"))
    in_order = F.array_sort(F.collect_list(F.struct("step", "stage")))
    plan = stage_model.select(F.array_join(in_order["stage"], SEPARATOR)).scalar()
    return journey.groupBy("journey").agg(F.count(F.lit(1)).alias("containers"), _hours(F.avg("took")).alias("avg_hours")).select(
        "journey", "containers", (F.col("containers") * 100.0 / delivered.select(F.count(F.lit(1))).scalar()).alias("share_pct"),
        "avg_hours", F.coalesce(F.col("journey") == plan, F.lit(False)).alias("planned"))


def remaining_hours(stage_model: DataFrame, durations: DataFrame) -> DataFrame:
    """(step, next_stage, remaining_stages, remaining_hours) for a container that has each step before it.

    ``durations`` has the mean hours per stage.  The hours are NULL if a remaining stage has none.
    """
    rest = Window.orderBy(F.col("step").desc())  # one row per stage of the flow
    hours = F.when(F.count_if(F.col("hours").isNull()).over(rest) == 0, F.sum("hours").over(rest))
    return stage_model.join(durations, stage_model["stage"] == durations["event_type"], "left").select(
        "step", F.col("stage").alias("next_stage"), F.count(F.lit(1)).over(rest).cast("int").alias("remaining_stages"),
        hours.alias("remaining_hours"))


def delivery_forecast(parsed: DataFrame, stage_model: DataFrame) -> DataFrame:
    """For each container under way: the stages left, the hours they take on average, and when it should be delivered.

    The events are summed up once per container and stage; states, mean hours and the
    newest event time all come from those sums.
    """
    per_stage = parsed.groupBy("container_id", "event_type").agg(
        F.max("event_time").alias("last_event_time"), F.sum("actual_duration_hours").alias("hours"),
        F.count("actual_duration_hours").alias("n"))
    checkpoint_root(parsed.sparkSession)
    per_stage = per_stage.checkpoint(eager=True)
    newest = F.unix_micros(per_stage.select(F.max("last_event_time")).scalar())
    durations = per_stage.groupBy("event_type").agg((F.sum("hours") / F.sum("n")).alias("hours"))
    under_way = (per_stage.where(F.col("container_id").isNotNull()).join(stage_steps(stage_model), "event_type")
                 .groupBy("container_id").agg(F.max("last_event_time").alias("last_event_time"), (F.max("step") + 1).alias("step"),
                                              F.bool_or(F.col("event_type") == model.DELIVERED).alias("completed"))
                 .where(~F.col("completed") & F.col("last_event_time").isNotNull()))
    due = F.unix_micros("last_event_time") + F.round(F.col("remaining_hours") * MICROS_PER_HOUR).cast("long")
    return under_way.join(remaining_hours(stage_model, durations), "step", "left").select(
        "container_id", "last_event_time", "next_stage", F.coalesce("remaining_stages", F.lit(0)).alias("remaining_stages"),
        "remaining_hours", F.timestamp_micros(due).alias("expected_delivery_time"), (due < newest).alias("overdue"))
