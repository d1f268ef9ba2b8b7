"""Grouped reports over parsed or enriched events.

Every report is one grouped aggregate.  Counts, sums, minima and maxima are
combined map-side (partial aggregation) before the shuffle, so a hot container
or zone costs one partial row per task, not one shuffled row per event.
Distinct container counts group on (key, container) first, which spreads a hot
container across tasks by its other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import model
from quayside.functions import scores as S
from quayside.functions.timecols import hours_between, utc_date, utc_hour_start
from quayside.operators.kpis import customs_columns, executive_columns


def _distinct_containers(cond=None):
    cid = F.col("container_id")
    return F.count_distinct(cid if cond is None else F.when(cond, cid))


def daily_port_summary(enriched: DataFrame) -> DataFrame:
    """One line per UTC day: events, containers, deliveries, delays, failures, bottlenecks."""
    return (
        enriched.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            _distinct_containers().alias("containers"),
            _distinct_containers(F.col("event_type") == model.DELIVERED).alias("delivered_containers"),
            F.count_if(F.col("status") == model.DELAYED).alias("delayed_events"),
            F.count_if(F.col("status") == model.FAILED).alias("failed_events"),
            F.count_if(F.col("is_bottleneck")).alias("bottleneck_events"),
            F.avg("delay_hours").alias("avg_delay_hours"),
            F.avg("system_pressure").alias("avg_system_pressure"),
        )
    )


def daily_report_revisions(parsed: DataFrame) -> DataFrame:
    """Each UTC day's figures as known at the end of every day on which more of its events were received.

    A container counts from the first report date that knows of it, so later figures
    add up from small counts per report date and no event is read once per revision.
    """
    received = parsed.where(F.col("event_time").isNotNull()).groupBy(
        utc_date(F.col("event_time")).alias("event_date"), utc_date(F.col("msg_timestamp")).alias("report_date"), "container_id",
    ).agg(
        F.count(F.lit(1)).alias("new_events"),
        F.count_if(F.col("event_type") == model.DELIVERED).alias("deliveries"),
        F.count_if(F.col("status") == model.DELAYED).alias("delayed_events"),
        F.count_if(F.col("status") == model.FAILED).alias("failed_events"),
        F.sum("delay_hours").alias("delay_hours"),
        F.count("delay_hours").alias("delays"),
    )
    container = Window.partitionBy("event_date", "container_id")
    named = F.col("container_id").isNotNull()
    first = received.withColumns({
        "is_new": named & (F.col("report_date") == F.min("report_date").over(container)),
        "newly_delivered": named & (F.col("report_date") == F.min(F.when(F.col("deliveries") > 0, F.col("report_date"))).over(container)),
    })
    counts = ("new_events", "delayed_events", "failed_events", "delay_hours", "delays")
    per_report = first.groupBy("event_date", "report_date").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.count_if("is_new").alias("containers"), F.count_if("newly_delivered").alias("delivered_containers"))
    day = Window.partitionBy("event_date")
    so_far = day.orderBy("report_date")
    events = F.sum("new_events").over(so_far)
    return per_report.select(
        "event_date", "report_date", "new_events", events.alias("events"),
        *[F.sum(c).over(so_far).alias(c) for c in ("containers", "delivered_containers", "delayed_events", "failed_events")],
        (F.sum("delay_hours").over(so_far) / F.sum("delays").over(so_far)).alias("avg_delay_hours"),
        (events * 100 / F.sum("new_events").over(day)).alias("complete_pct"),
    )


def customs_risk_summary(enriched: DataFrame) -> DataFrame:
    """Daily customs picture over customs events with an event time."""
    customs = enriched.where(S.is_customs_event(F.col("event_type")) & F.col("event_time").isNotNull())
    return (
        customs.select("event_time", "container_id", *customs_columns())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("customs_events"),
            _distinct_containers().alias("containers"),
            F.count_if(F.col("manual_review_flag")).alias("manual_reviews"),
            F.count_if(F.col("customs_delay_flag")).alias("delayed_events"),
            F.count_if(F.col("high_risk_cargo")).alias("high_risk_events"),
            F.avg("inspection_pressure").alias("avg_inspection_pressure"),
        )
    )


def executive_alert_summary(enriched: DataFrame) -> DataFrame:
    """Events, containers and P1 events per UTC day and executive alert level."""
    scored = enriched.where(F.col("event_time").isNotNull()).select(
        "event_time", "container_id", *executive_columns())
    return (
        scored.groupBy(utc_date(F.col("event_time")).alias("event_date"), "executive_alert_level")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _distinct_containers().alias("containers"),
            F.count_if(F.col("priority_queue") == "P1").alias("p1_events"),
        )
    )


def bottleneck_hotspots(enriched: DataFrame) -> DataFrame:
    """Per zone and stage: events, bottleneck events, bottleneck rate, mean score."""
    flag = S.bottleneck_flag_local(F.col("delay_hours"), F.col("operation_state"))
    rows = enriched.where(F.col("zone").isNotNull() & F.col("event_type").isNotNull()).select(
        "zone", "event_type", flag.alias("flag"),
        S.bottleneck_score(F.col("delay_hours"), F.col("system_pressure"), flag).alias("score"),
    )
    agg = rows.groupBy("zone", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("flag")).alias("bottleneck_events"),
        F.avg("score").alias("avg_bottleneck_score"),
    )
    return agg.select(
        "zone", "event_type", "events", "bottleneck_events",
        (F.col("bottleneck_events") * 100.0 / F.col("events")).alias("bottleneck_rate_pct"),
        "avg_bottleneck_score",
    )


def shipping_line_performance(enriched: DataFrame) -> DataFrame:
    """Per shipping line: events, containers, delay rate, mean delay, failures, mean risk."""
    agg = enriched.where(F.col("shipping_line").isNotNull()).groupBy("shipping_line").agg(
        F.count(F.lit(1)).alias("events"),
        _distinct_containers().alias("containers"),
        F.count_if(F.col("status") == model.DELAYED).alias("delayed_events"),
        F.count_if(F.col("status") == model.FAILED).alias("failed_events"),
        F.avg("delay_hours").alias("avg_delay_hours"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    return agg.select(
        "shipping_line", "events", "containers", "delayed_events", "failed_events",
        (F.col("delayed_events") * 100.0 / F.col("events")).alias("delay_rate_pct"),
        "avg_delay_hours", "avg_risk_score",
    )


def failure_reason_breakdown(parsed: DataFrame, readable: F.Column) -> DataFrame:
    """Per (status, failure_reason) pair of readable messages: events, containers, first/last seen."""
    return parsed.where(readable).groupBy("status", "failure_reason").agg(
        F.count(F.lit(1)).alias("events"),
        _distinct_containers().alias("containers"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def zone_daily_congestion(enriched: DataFrame) -> DataFrame:
    """Per UTC day and zone: events, bottleneck events, mean heat score, peak pressure."""
    rows = enriched.where(F.col("event_time").isNotNull() & F.col("zone").isNotNull()).select(
        utc_date(F.col("event_time")).alias("event_date"), "zone", "is_bottleneck", "system_pressure",
        S.operational_heat_score(F.col("delay_hours"), F.col("system_pressure"),
                                 F.col("is_bottleneck")).alias("heat"),
    )
    return rows.groupBy("event_date", "zone").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_bottleneck")).alias("bottleneck_events"),
        F.avg("heat").alias("avg_operational_heat_score"),
        F.max("system_pressure").alias("max_system_pressure"),
    )


def port_pressure_by_hour(parsed: DataFrame) -> DataFrame:
    """Per UTC hour: events, mean and peak pressure, high-pressure and delayed events."""
    return (
        parsed.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("system_pressure").alias("avg_system_pressure"),
            F.max("system_pressure").alias("max_system_pressure"),
            F.count_if(F.col("system_pressure") >= 70).alias("high_pressure_events"),
            F.count_if(F.col("status") == model.DELAYED).alias("delayed_events"),
        )
    )


def stage_duration_stats(enriched: DataFrame, stage_model: DataFrame) -> DataFrame:
    """Per stage: mean planned, actual and delay hours, planned hours outside the model, efficiency."""
    stages = stage_model.select(F.col("stage").alias("event_type"), "min_planned_hours", "max_planned_hours")
    rows = enriched.join(stages, "event_type")
    planned = F.col("planned_duration_hours")
    outside = planned.isNotNull() & ~planned.between(F.col("min_planned_hours"), F.col("max_planned_hours"))
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(planned).alias("avg_planned_hours"),
        F.avg("actual_duration_hours").alias("avg_actual_hours"),
        F.avg("delay_hours").alias("avg_delay_hours"),
        F.avg("stage_efficiency_ratio").alias("avg_efficiency"),
        F.count_if(outside).alias("planned_out_of_range"),
    )


def observed_delay_rates(with_probability: DataFrame) -> DataFrame:
    """Observed delay, failure and hold shares per stage and pressure level, beside the model.

    ``with_probability`` is enriched events of known stages carrying
    ``effective_delay_probability`` (see ``lifecycle.with_delay_probability``).
    """
    rows = with_probability.where(F.col("system_pressure").isNotNull())
    agg = rows.groupBy("event_type", "pressure_level").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == model.DELAYED).alias("_delayed"),
        F.count_if(F.col("status") == model.FAILED).alias("_failed"),
        F.count_if(F.col("status") == model.HOLD).alias("_hold"),
        F.avg("effective_delay_probability").alias("model_delay_probability"),
    )
    return agg.select(
        "event_type", "pressure_level", "events",
        (F.col("_delayed") / F.col("events")).alias("delayed_share"),
        (F.col("_failed") / F.col("events")).alias("failed_share"),
        (F.col("_hold") / F.col("events")).alias("hold_share"),
        "model_delay_probability",
    )


def zone_dwell_hours(parsed: DataFrame) -> DataFrame:
    """Per container and zone: first and last event there, events, and hours between them.

    Yard planning needs to know how long containers occupy each zone; a
    container whose zone changes mid-flow gets one row per zone.
    """
    rows = parsed.where(F.col("container_id").isNotNull() & F.col("zone").isNotNull()
                        & F.col("event_time").isNotNull())
    agg = rows.groupBy("container_id", "zone").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.select("container_id", "zone", "first_event_time", "last_event_time", "events",
                      hours_between(F.col("first_event_time"), F.col("last_event_time")).alias("dwell_hours"))


def customs_inspection_rate(parsed: DataFrame) -> DataFrame:
    """Per UTC week (Monday) and shipping line: containers submitted to customs, inspected, and the rate.

    A container counts as submitted in a week when it has a CUSTOMS_SUBMITTED
    event that week, and as inspected when it also has a CUSTOMS_INSPECTED
    event that week; the rate targets customs attention by carrier.
    """
    t, cid = F.col("event_type"), F.col("container_id")
    rows = parsed.where(cid.isNotNull() & F.col("shipping_line").isNotNull() & F.col("event_time").isNotNull()
                        & t.isin("CUSTOMS_SUBMITTED", "CUSTOMS_INSPECTED"))
    week = F.date_trunc("week", utc_date(F.col("event_time")).cast("timestamp")).cast("date")
    per_container = rows.groupBy(week.alias("week_start"), "shipping_line", "container_id").agg(
        F.bool_or(t == "CUSTOMS_SUBMITTED").alias("_submitted"),
        F.bool_or(t == "CUSTOMS_INSPECTED").alias("_inspected"),
    )
    agg = per_container.groupBy("week_start", "shipping_line").agg(
        F.count_if(F.col("_submitted")).alias("containers_submitted"),
        F.count_if(F.col("_submitted") & F.col("_inspected")).alias("containers_inspected"),
    )
    return agg.where(F.col("containers_submitted") > 0).select(
        "week_start", "shipping_line", "containers_submitted", "containers_inspected",
        (F.col("containers_inspected") * 100.0 / F.col("containers_submitted")).alias("inspection_rate_pct"),
    )


def line_delivery_sla(parsed: DataFrame, sla_hours: float = 72.0) -> DataFrame:
    """Per shipping line: containers arrived, delivered, delivered within ``sla_hours``, turnaround.

    A container belongs to the line on its earliest VESSEL_ARRIVED event; its
    turnaround is the hours from that arrival to its earliest DELIVERED event.
    Containers still in port count as arrived but not delivered.  Carriers are
    compared on how quickly their boxes leave the port.
    """
    t, et = F.col("event_type"), F.col("event_time")
    per_container = (
        parsed.where(F.col("container_id").isNotNull() & et.isNotNull() & t.isin("VESSEL_ARRIVED", model.DELIVERED))
        .groupBy("container_id").agg(
            F.min(F.when(t == "VESSEL_ARRIVED", F.struct(et.alias("at"), F.col("shipping_line").alias("line"))))
            .alias("_arrival"),
            F.min(F.when(t == model.DELIVERED, et)).alias("_delivered"),
        )
        .where(F.col("_arrival").isNotNull() & F.col("_arrival.line").isNotNull())
    )
    turnaround = hours_between(F.col("_arrival.at"), F.col("_delivered"))
    rows = per_container.select(F.col("_arrival.line").alias("shipping_line"), turnaround.alias("_hours"))
    agg = rows.groupBy("shipping_line").agg(
        F.count(F.lit(1)).alias("containers_arrived"),
        F.count("_hours").alias("containers_delivered"),
        F.count_if(F.col("_hours") <= F.lit(float(sla_hours))).alias("delivered_within_sla"),
        F.avg("_hours").alias("avg_turnaround_hours"),
    )
    return agg.select(
        "shipping_line", "containers_arrived", "containers_delivered", "delivered_within_sla",
        (F.col("delivered_within_sla") * 100.0 / F.col("containers_arrived")).alias("sla_rate_pct"),
        "avg_turnaround_hours",
    )
