"""The five KPI tables: flow, bottleneck, customs, congestion and executive.

Flow is a windowed aggregate per event-time window and stage; the other four
are per-event projections of enriched events.  All of them work on batch and
streaming DataFrames; none starts a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import model
from quayside.functions import scores as S
from quayside.functions.rounding import hundredths, mean_2dp, mean_of_hundredths_2dp, pct_2dp

FLOW_COLUMNS = ["window_start", "window_end", "event_type", "containers_processed",
                "avg_delay_hours", "avg_efficiency", "success_rate_pct"]


def flow_partials(enriched: DataFrame, width: str = "1 minute") -> DataFrame:
    """Additive parts of the flow indicators per (window, event_type).

    Sums of whole hours and of efficiency hundredths are exact, so partial
    aggregates combine across partitions (and streaming state) without
    rounding drift.
    """
    return (
        enriched.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", width).alias("window"), "event_type")
        .agg(
            F.count(F.lit(1)).alias("containers_processed"),
            F.sum(F.col("delay_hours").cast("long")).alias("_delay_sum"),
            F.count("delay_hours").alias("_delay_n"),
            F.sum(hundredths(F.col("stage_efficiency_ratio"))).alias("_eff_sum"),
            F.count("stage_efficiency_ratio").alias("_eff_n"),
            F.count_if(F.col("status") == model.SUCCESS).alias("_success_n"),
        )
    )


def flow_from_partials(partials: DataFrame) -> DataFrame:
    """Round the flow partials into the published flow indicators."""
    return partials.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "event_type",
        "containers_processed",
        mean_2dp("_delay_sum", "_delay_n").alias("avg_delay_hours"),
        mean_of_hundredths_2dp("_eff_sum", "_eff_n").alias("avg_efficiency"),
        pct_2dp("_success_n", "containers_processed").alias("success_rate_pct"),
    )


def flow_kpis(enriched: DataFrame, width: str = "1 minute") -> DataFrame:
    """Events, mean delay, mean efficiency and success rate per window and stage.

    Windows are tumbling, ``[start, end)``, aligned to the Unix epoch; a NULL
    event_type is a group of its own; windows without events give no row.
    """
    return flow_from_partials(flow_partials(enriched, width))


BOTTLENECK_COLUMNS = ["sequence_id", "container_id", "zone", "delay_hours", "system_pressure",
                      "bottleneck_flag_local", "bottleneck_score", "zone_pressure_index", "kpi_category"]


def bottleneck_kpis(enriched: DataFrame) -> DataFrame:
    """Per event: local bottleneck flag, bottleneck score, zone pressure index."""
    flag = S.bottleneck_flag_local(F.col("delay_hours"), F.col("operation_state"))
    return enriched.select(
        "sequence_id", "container_id", "zone", "delay_hours", "system_pressure",
        flag.alias("bottleneck_flag_local"),
        S.bottleneck_score(F.col("delay_hours"), F.col("system_pressure"), flag).alias("bottleneck_score"),
        S.zone_pressure_index(F.col("system_pressure"), F.col("delay_hours")).alias("zone_pressure_index"),
        F.lit("BOTTLENECK_INTELLIGENCE").alias("kpi_category"),
    )


CUSTOMS_COLUMNS = ["sequence_id", "container_id", "zone", "event_type", "delay_hours",
                   "customs_delay_flag", "inspection_pressure", "manual_review_flag",
                   "customs_risk_tier", "clearance_efficiency_score", "high_risk_cargo", "kpi_category"]


def customs_columns() -> list:
    review = S.manual_review_flag(F.col("status"), F.col("failure_reason"))
    return [
        S.customs_delay_flag(F.col("delay_hours")).alias("customs_delay_flag"),
        S.inspection_pressure(F.col("system_pressure")).alias("inspection_pressure"),
        review.alias("manual_review_flag"),
        S.customs_risk_tier(F.col("risk_score")).alias("customs_risk_tier"),
        S.clearance_efficiency_score(F.col("stage_efficiency_ratio")).alias("clearance_efficiency_score"),
        S.high_risk_cargo(F.col("delay_hours"), review, F.col("customs_risk")).alias("high_risk_cargo"),
    ]


def customs_kpis(enriched: DataFrame) -> DataFrame:
    """Per customs event (stage name starting with CUSTOMS): customs indicators."""
    return enriched.where(S.is_customs_event(F.col("event_type"))).select(
        "sequence_id", "container_id", "zone", "event_type", "delay_hours",
        *customs_columns(),
        F.lit("CUSTOMS_INTELLIGENCE").alias("kpi_category"),
    )


CONGESTION_COLUMNS = ["sequence_id", "container_id", "zone", "delay_hours", "system_pressure",
                      "zone_pressure_score", "delay_congestion_score", "zone_bottleneck_rate",
                      "congestion_trend", "operational_heat_score", "kpi_category"]


def congestion_kpis(enriched: DataFrame) -> DataFrame:
    """Per event: zone pressure, delay congestion, bottleneck rate, trend, heat."""
    return enriched.select(
        "sequence_id", "container_id", "zone", "delay_hours", "system_pressure",
        S.zone_pressure_score(F.col("system_pressure")).alias("zone_pressure_score"),
        S.delay_congestion_score(F.col("delay_hours")).alias("delay_congestion_score"),
        S.zone_bottleneck_rate(F.col("is_bottleneck")).alias("zone_bottleneck_rate"),
        S.congestion_trend(F.col("system_pressure")).alias("congestion_trend"),
        S.operational_heat_score(F.col("delay_hours"), F.col("system_pressure"),
                                 F.col("is_bottleneck")).alias("operational_heat_score"),
        F.lit("CONGESTION_INTELLIGENCE").alias("kpi_category"),
    )


EXECUTIVE_COLUMNS = ["sequence_id", "container_id", "zone", "executive_risk_index",
                     "port_health_score", "stability_index", "executive_alert_level",
                     "priority_queue", "executive_summary", "kpi_category"]


def executive_columns() -> list:
    d, p, risk = F.col("delay_hours"), F.col("system_pressure"), F.col("risk_score")
    index = S.executive_risk_index(d, p, risk)
    return [
        index.alias("executive_risk_index"),
        S.port_health_score(d, p).alias("port_health_score"),
        S.stability_index(F.col("stage_efficiency_ratio"), d).alias("stability_index"),
        S.executive_alert_level(d, p, risk).alias("executive_alert_level"),
        S.priority_queue(risk, F.col("customs_risk"), p).alias("priority_queue"),
        S.executive_summary(index).alias("executive_summary"),
    ]


def executive_kpis(enriched: DataFrame) -> DataFrame:
    """Per event: risk index, port health, stability, alert, queue, summary."""
    return enriched.select(
        "sequence_id", "container_id", "zone",
        *executive_columns(),
        F.lit("EXECUTIVE_PLATFORM").alias("kpi_category"),
    )


def priority_worklist(enriched: DataFrame, k: int = 100) -> DataFrame:
    """The k events with the highest executive risk index, earliest arrival first on ties.

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps k rows, one
    merge of k rows per task), so no task sorts the whole table.
    """
    scored = enriched.select(
        "msg_partition", "msg_offset", "msg_timestamp", "sequence_id", "container_id", "zone",
        "event_type", *executive_columns(),
    ).where(F.col("executive_risk_index").isNotNull())
    order = [F.col("executive_risk_index").desc(), F.col("msg_timestamp").asc(),
             F.col("msg_partition").asc(), F.col("msg_offset").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "msg_partition", "msg_offset", "sequence_id", "container_id", "zone", "event_type",
        "executive_risk_index", "executive_alert_level", "priority_queue",
    )


def sink_projection(df: DataFrame, drop=("kpi_category", "window_start", "window_end")) -> DataFrame:
    """Drop the label and window-bound columns the stored KPI tables leave out."""
    return df.drop(*[c for c in drop if c in df.columns])
