"""Container lifecycle: state, next stage, pressure, delay model, timeline, audits.

The flow rules (eight stages in order, DELIVERED last, pressure rising by 2.5
per container in port, the delay probability of a stage) are checked and
derived over a real event table.

Per-container sequences are the skew risk: one test container can hold a
tenth of all events.  Sequence work (previous event, earlier delivery) is
therefore done per (container, bucket) partition, with buckets that are
ranges of the (container, time) order, and only a one-row summary per
bucket is carried across bucket boundaries, so no container's whole history
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import model
from quayside.functions.timecols import MICROS_PER_HOUR, hours_between, plus_hours
from quayside.operators.ordering import in_ordered_buckets, running_total
from quayside.session import checkpoint_root

DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR

# Order of a container's rows: event time, then arrival.
SEQUENCE_ORDER = ["event_time", "msg_timestamp", "msg_partition", "msg_offset"]


def _time_bucket(ts: Column, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros)).cast("long")


def stage_steps(stage_model: DataFrame) -> DataFrame:
    """(event_type, step) for the stages of the model."""
    return stage_model.select(F.col("stage").alias("event_type"), "step")


def _staged(parsed: DataFrame, stage_model: DataFrame) -> DataFrame:
    """Rows with a container id whose event_type is a stage, with the stage's step."""
    return parsed.where(F.col("container_id").isNotNull()).join(stage_steps(stage_model), "event_type")


def container_state(parsed: DataFrame, stage_model: DataFrame) -> DataFrame:
    """One row per container: step reached, delivered, attributes of its latest row.

    The latest row is the greatest (event_time, arrival) with NULL event time
    least; ``max`` over a struct compares fields left to right with NULL
    lowest, and is combined map-side like any other aggregate.
    """
    latest = F.max(F.struct(*[F.col(c) for c in SEQUENCE_ORDER],
                            "container_type", "shipping_line", "zone", "weight", "event_type"))
    agg = _staged(parsed, stage_model).groupBy("container_id").agg(
        (F.max("step") + 1).cast("int").alias("step"),
        F.bool_or(F.col("event_type") == model.DELIVERED).alias("completed"),
        latest.alias("_latest"),
        F.max("event_time").alias("last_event_time"),
    )
    return agg.select(
        "container_id", "step", "completed",
        F.col("_latest.container_type").alias("container_type"),
        F.col("_latest.shipping_line").alias("shipping_line"),
        F.col("_latest.zone").alias("zone"),
        F.col("_latest.weight").alias("weight"),
        "last_event_time",
        F.col("_latest.event_type").alias("last_stage"),
    )


STATE_COLUMNS = ["container_id", "step", "completed", "container_type", "shipping_line", "zone",
                 "weight", "last_event_time"]


def next_stage(state: DataFrame, stage_model: DataFrame) -> DataFrame:
    """The stage at position ``step`` of the flow; NULL once the flow is done."""
    stages = stage_model.select(F.col("step").alias("_s"), F.col("stage").alias("next_stage"))
    return (state.select("container_id", "step")
            .join(stages, F.col("step") == F.col("_s"), "left")
            .select("container_id", "step", "next_stage"))


def stalled_containers(parsed: DataFrame, stage_model: DataFrame, idle_hours: float = 48.0) -> DataFrame:
    """Undelivered containers whose last event is ``idle_hours`` or more before the newest event.

    One aggregate per container over all rows gives both the container state
    (from rows of known stages) and each container's newest event time of any
    kind; that small table is checkpointed, and the newest event in the data
    is its maximum, so the events are read and decoded once.
    """
    rows = parsed.join(stage_steps(stage_model), "event_type", "left")
    staged = F.col("step").isNotNull()
    latest = F.max(F.when(staged, F.struct(*[F.col(c) for c in SEQUENCE_ORDER], "event_type")))
    per_container = rows.groupBy("container_id").agg(
        (F.max("step") + 1).cast("int").alias("step"),
        F.bool_or(staged & (F.col("event_type") == model.DELIVERED)).alias("completed"),
        latest.alias("_latest"),
        F.max(F.when(staged, F.col("event_time"))).alias("last_event_time"),
        F.max("event_time").alias("_newest_any"),
    )
    checkpoint_root(parsed.sparkSession)
    per_container = per_container.checkpoint(eager=True)
    as_of = per_container.select(F.max("_newest_any")).scalar()
    idle = hours_between(F.col("last_event_time"), as_of)
    cutoff = F.unix_micros(as_of) - F.lit(int(round(idle_hours * MICROS_PER_HOUR)))
    stalled = per_container.where(
        F.col("container_id").isNotNull() & F.col("step").isNotNull() & ~F.col("completed")
        & F.col("last_event_time").isNotNull() & (F.unix_micros(F.col("last_event_time")) <= cutoff))
    with_next = stalled.join(
        stage_model.select(F.col("step").alias("_s"), F.col("stage").alias("next_stage")),
        F.col("step") == F.col("_s"), "left")
    return with_next.select("container_id", F.col("_latest.event_type").alias("last_stage"), "last_event_time",
                            idle.alias("idle_hours"), "next_stage")


def port_pressure(parsed: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Pressure implied at each container's first event: 2.5 per container seen so far, capped at 100.

    Containers are first counted per distinct first-event time, so any number
    of containers that share a time cost one row; the running count over those
    times is taken bucket by bucket (hours of time) and joined back.
    """
    firsts = (parsed.where(F.col("container_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("container_id").agg(F.min("event_time").alias("first_event_time")))
    # Read three times below (per-time counts, their running total, the
    # join back); stored once so the events are decoded once.
    checkpoint_root(parsed.sparkSession)
    firsts = firsts.checkpoint(eager=True)
    per_time = firsts.groupBy("first_event_time").agg(F.count(F.lit(1)).alias("_arrivals"))
    so_far = running_total(per_time, _time_bucket(F.col("first_event_time"), bucket_micros),
                           [F.col("first_event_time")], F.col("_arrivals"), "containers_so_far")
    return firsts.join(so_far.select("first_event_time", "containers_so_far"), "first_event_time").select(
        "container_id", "first_event_time", "containers_so_far",
        F.least(F.col("containers_so_far") * F.lit(model.PRESSURE_STEP),
                F.lit(model.PRESSURE_MAX)).alias("port_pressure"),
    )


def with_delay_probability(events: DataFrame, stage_model: DataFrame) -> DataFrame:
    """Events of known stages with base, adjusted and effective delay probability.

    adjusted = min(0.95, base + pressure / 100 * 0.30); effective =
    min(adjusted, 0.90), because failures and holds take the first 0.10.
    """
    stages = stage_model.select(F.col("stage").alias("event_type"), "base_delay_probability")
    rows = events.join(stages, "event_type")
    p = F.col("system_pressure")
    adjusted = F.when(p.isNotNull(), F.least(F.lit(0.95), F.col("base_delay_probability") + p / 100.0 * 0.30))
    return rows.withColumns({
        "adjusted_delay_probability": adjusted,
        "effective_delay_probability": F.when(p.isNotNull(), F.least(adjusted, F.lit(0.90))),
    })


def delay_probability(parsed: DataFrame, stage_model: DataFrame) -> DataFrame:
    return with_delay_probability(parsed, stage_model).select(
        "msg_partition", "msg_offset", "event_type", "system_pressure", "base_delay_probability",
        "adjusted_delay_probability", "effective_delay_probability")


def _sequenced(rows: DataFrame, buckets: int | None) -> DataFrame:
    """Rows cut into ordered buckets of their (container, event time, arrival) order.

    A container with a very dense stretch of events is split across buckets
    like any other range of rows.  The rows are stored once: the sequence jobs
    read them twice (the per-row window and the per-bucket carry), so the
    message values are decoded once and a lost executor re-reads stored rows
    instead of decoding again.
    """
    return in_ordered_buckets(rows, [F.col(c) for c in ("container_id", *SEQUENCE_ORDER)], buckets)


def _bucket_window() -> Window:
    return Window.partitionBy("container_id", "_bucket").orderBy(*SEQUENCE_ORDER)


def stage_timeline(parsed: DataFrame, buckets: int | None = None) -> DataFrame:
    """Expected time of each event (previous event + this stage's hours) and the slack against it."""
    rows = _sequenced(
        parsed.where(F.col("container_id").isNotNull() & F.col("event_time").isNotNull())
        .select("msg_partition", "msg_offset", "msg_timestamp", "container_id", "event_type",
                "event_time", "actual_duration_hours"),
        buckets)
    in_bucket = rows.withColumn("_prev", F.lag("event_time").over(_bucket_window()))
    # The row before a bucket's first row is the last row of the container's
    # previous non-empty bucket, whose event_time is that bucket's maximum.
    carry = (rows.groupBy("container_id", "_bucket").agg(F.max("event_time").alias("_last"))
             .withColumn("_carry", F.lag("_last").over(Window.partitionBy("container_id").orderBy("_bucket")))
             .select("container_id", "_bucket", "_carry"))
    joined = in_bucket.join(carry, ["container_id", "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    expected = plus_hours(prev, F.col("actual_duration_hours"))
    return joined.select(
        "msg_partition", "msg_offset", "container_id", "event_type", "event_time",
        prev.alias("previous_event_time"),
        expected.alias("expected_time"),
        hours_between(expected, F.col("event_time")).alias("slack_hours"),
    )


AUDIT_ATTRIBUTES = ["container_type", "shipping_line", "zone", "weight"]


def audit_lifecycle(parsed: DataFrame, stage_model: DataFrame, buckets: int | None = None) -> DataFrame:
    """Lifecycle faults per row: wrong first stage, skipped, repeated or reversed
    stage, event after delivery, changed attributes."""
    rows = _sequenced(
        _staged(parsed.where(F.col("event_time").isNotNull()), stage_model).select(
            "msg_partition", "msg_offset", "msg_timestamp", "container_id", "event_type", "event_time",
            "step", *AUDIT_ATTRIBUTES),
        buckets)
    key = F.struct(*[F.col(c) for c in SEQUENCE_ORDER])
    snapshot = F.struct(F.col("step").alias("step"), *[F.col(a) for a in AUDIT_ATTRIBUTES])
    w = _bucket_window()
    in_bucket = rows.withColumns({
        "_key": key,
        "_prev": F.lag(snapshot).over(w),
        "_dlv_before": F.min(F.when(F.col("event_type") == model.DELIVERED, key)).over(
            w.rowsBetween(Window.unboundedPreceding, -1)),
    })
    per_bucket = rows.groupBy("container_id", "_bucket").agg(
        F.max(F.struct(key.alias("k"), snapshot.alias("s"))).alias("_last"),
        F.min(F.when(F.col("event_type") == model.DELIVERED, key)).alias("_dlv"),
    )
    wb = Window.partitionBy("container_id").orderBy("_bucket")
    carry = per_bucket.select(
        "container_id", "_bucket",
        F.lag(F.col("_last.s")).over(wb).alias("_carry_prev"),
        F.min("_dlv").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_dlv"),
    )
    j = in_bucket.join(carry, ["container_id", "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    delivered_before = F.coalesce(F.col("_dlv_before"), F.col("_carry_dlv")).isNotNull()
    changed = None
    for a in AUDIT_ATTRIBUTES:
        diff = F.col(a).isNotNull() & prev[a].isNotNull() & (F.col(a) != prev[a])
        changed = diff if changed is None else (changed | diff)
    has_prev = prev.isNotNull()
    rules = F.array(
        F.when(~has_prev & (F.col("step") != 0), F.lit("wrong_first_stage")),
        F.when(has_prev & (F.col("step") > prev["step"] + 1), F.lit("skipped_stage")),
        F.when(has_prev & (F.col("step") == prev["step"]), F.lit("repeated_stage")),
        F.when(has_prev & (F.col("step") < prev["step"]), F.lit("stage_reversed")),
        F.when(has_prev & delivered_before, F.lit("after_delivery")),
        F.when(has_prev & changed, F.lit("attribute_changed")),
    )
    return j.select("container_id", "msg_partition", "msg_offset", "event_type", "event_time",
                    F.explode(F.array_compact(rules)).alias("rule"))


def container_journey_summary(parsed: DataFrame, stage_model: DataFrame) -> DataFrame:
    """Per container: first and last event, events, stages reached, delivery, delay, dwell."""
    stages = stage_model.select(F.col("stage").alias("_stage"))
    rows = (parsed.where(F.col("container_id").isNotNull() & F.col("event_time").isNotNull())
            .join(stages, F.col("event_type") == F.col("_stage"), "left"))
    agg = rows.groupBy("container_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("_stage").cast("int").alias("distinct_stages"),
        F.bool_or(F.col("event_type") == model.DELIVERED).alias("delivered"),
        F.coalesce(F.sum(F.col("delay_hours").cast("long")), F.lit(0)).alias("total_delay_hours"),
    )
    return agg.select(
        "container_id", "first_event_time", "last_event_time", "events", "distinct_stages",
        "delivered", "total_delay_hours",
        hours_between(F.col("first_event_time"), F.col("last_event_time")).alias("dwell_hours"),
    )


def top_delayed_containers(journeys: DataFrame, k: int = 20) -> DataFrame:
    """The k containers with the most total delay hours (ties by container id)."""
    order = [F.col("total_delay_hours").desc(), F.col("container_id").asc()]
    top = journeys.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "container_id", "total_delay_hours", "events", "distinct_stages", "delivered",
    )


def customs_clearance_times(parsed: DataFrame) -> DataFrame:
    """Per container: hours from customs submission to clearance, inspection, customs delay."""
    et, t = F.col("event_time"), F.col("event_type")
    agg = (parsed.where(F.col("container_id").isNotNull() & et.isNotNull())
           .groupBy("container_id").agg(
               F.min(F.when(t == "CUSTOMS_SUBMITTED", et)).alias("submitted_time"),
               F.min(F.when(t == "CUSTOMS_CLEAR", et)).alias("cleared_time"),
               F.bool_or(t == "CUSTOMS_INSPECTED").alias("inspected"),
               F.coalesce(F.sum(F.when(t.startswith("CUSTOMS"), F.col("delay_hours").cast("long"))),
                          F.lit(0)).alias("customs_delay_hours"),
           ))
    return agg.where(F.col("submitted_time").isNotNull() & F.col("cleared_time").isNotNull()).select(
        "container_id", "submitted_time", "cleared_time",
        hours_between(F.col("submitted_time"), F.col("cleared_time")).alias("clearance_hours"),
        F.coalesce(F.col("inspected"), F.lit(False)).alias("inspected"),
        "customs_delay_hours",
    )
