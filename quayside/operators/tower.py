"""Control-tower figures: live and previous windows, headline cards, distributions.

The live window is the newest ``n`` messages in arrival order (broker time,
then partition and offset); the previous window is the oldest ``n`` of the
newest ``2n``.  Both are top-k selections: each task keeps its own best ``k``
rows and one merge picks the final ``k``, so the whole history is never
sorted.  Distributions are plain grouped counts over any event table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import model


def newest_first() -> list:
    return [F.col(c).desc() for c in model.ARRIVAL_ORDER]


def oldest_first() -> list:
    return [F.col(c).asc() for c in model.ARRIVAL_ORDER]


def live_window(parsed: DataFrame, n: int = 300) -> DataFrame:
    """The newest ``n`` messages by arrival (all of them if fewer)."""
    return parsed.orderBy(*newest_first()).limit(n)


def previous_window(parsed: DataFrame, n: int = 300) -> DataFrame:
    """The oldest ``n`` of the newest ``2n`` messages; overlaps the live window when fewer than ``2n`` exist."""
    return parsed.orderBy(*newest_first()).limit(2 * n).orderBy(*oldest_first()).limit(n)


def append_and_retain(history: DataFrame, new: DataFrame, n: int = 3000) -> DataFrame:
    """Append new messages (duplicates included) and keep the newest ``n`` by arrival."""
    return history.unionByName(new).orderBy(*newest_first()).limit(n)


def _window_counts() -> list:
    cid, st = F.col("container_id"), F.col("status")
    return [
        F.count_distinct(cid).alias("containers"),
        F.count_distinct(F.when(F.col("event_type") == model.DELIVERED, cid)).alias("delivered"),
        F.count_distinct(F.when(st.isin(model.DELAYED, model.HOLD), cid)).alias("delayed"),
        F.count_distinct(F.when(st == model.FAILED, cid)).alias("failed"),
        F.avg("system_pressure").alias("avg_pressure"),
    ]


def live_container_counts(parsed: DataFrame, n: int = 300) -> DataFrame:
    """Distinct containers in the live window: all, delivered, delayed or held, failed; rate and pressure."""
    agg = live_window(parsed, n).agg(*_window_counts())
    rate = F.coalesce(F.try_divide(F.col("failed") * 100.0, F.col("containers")), F.lit(0.0))
    return agg.select("containers", "delivered", "delayed", "failed",
                      rate.alias("failure_rate_pct"), "avg_pressure")


def _tagged_windows(parsed: DataFrame, n: int) -> DataFrame:
    """The newest ``2n`` messages, each flagged as in the live and/or previous window.

    One top-k selection serves both windows: the live window is the first
    ``n`` of them newest-first, the previous window the last ``n`` (the two
    overlap when fewer than ``2n`` messages exist).  The ranking window runs
    over at most ``2n`` rows.
    """
    top = parsed.orderBy(*newest_first()).limit(2 * n)
    ranked = top.withColumns({
        "_rank": F.row_number().over(Window.orderBy(*newest_first())),
        "_total": F.count(F.lit(1)).over(Window.partitionBy()),
    })
    return ranked.withColumns({
        "_in_live": F.col("_rank") <= n,
        "_in_previous": F.col("_total") - F.col("_rank") < n,
    })


def _by_window(value, live: bool):
    return F.when(F.col("_in_live" if live else "_in_previous"), value)


def window_deltas(parsed: DataFrame, n: int = 300) -> DataFrame:
    """Live minus previous: distinct failed containers and mean pressure, with worsening flags."""
    failed = F.when(F.col("status") == model.FAILED, F.col("container_id"))
    agg = _tagged_windows(parsed, n).agg(
        F.count_distinct(_by_window(failed, True)).alias("failed_live"),
        F.count_distinct(_by_window(failed, False)).alias("failed_previous"),
        F.avg(_by_window(F.col("system_pressure"), True)).alias("pressure_live"),
        F.avg(_by_window(F.col("system_pressure"), False)).alias("pressure_previous"),
    )
    fd = F.col("failed_live") - F.col("failed_previous")
    pd_ = F.col("pressure_live") - F.col("pressure_previous")
    return agg.select(
        "failed_live", "failed_previous", fd.alias("failed_delta"), (fd > 0).alias("failed_worsening"),
        "pressure_live", "pressure_previous", pd_.alias("pressure_delta"),
        (pd_ > 0).alias("pressure_worsening"),
    )


def _fixed_2dp(hundredths_col) -> F.Column:
    """Format a non-negative count of hundredths as ``d.dd``."""
    return F.format_string("%d.%02d", F.floor(hundredths_col / 100).cast("long"),
                           F.pmod(hundredths_col, F.lit(100)).cast("long"))


def control_tower_cards(parsed: DataFrame, n: int = 300) -> DataFrame:
    """The six headline cards as (position, title, value) rows."""
    cid, st = F.col("container_id"), F.col("status")
    failed = F.when(st == model.FAILED, cid)
    # Decimal means: a difference of doubles can fall just short of a tie.  Doubles serve where a value doesn't fit.
    p, exact = F.col("system_pressure"), F.col("system_pressure").try_cast("decimal(20,6)")
    agg = _tagged_windows(parsed, n).agg(
        F.count_distinct(_by_window(cid, True)).alias("C"),
        F.count_distinct(_by_window(F.when(F.col("event_type") == model.DELIVERED, cid), True)).alias("D"),
        F.count_distinct(_by_window(F.when(st.isin(model.DELAYED, model.HOLD), cid), True)).alias("H"),
        F.count_distinct(_by_window(failed, True)).alias("F"),
        F.count_distinct(_by_window(failed, False)).alias("Fp"),
        F.struct(F.avg(_by_window(exact, True)).alias("P"), F.avg(_by_window(exact, False)).alias("Pp")).alias("exact"),
        F.struct(F.avg(_by_window(p, True)).alias("P"), F.avg(_by_window(p, False)).alias("Pp")).alias("near"),
        (F.count(p) == F.count(exact)).alias("fits"),
    )

    def rounded(of) -> F.Column:
        """A figure of both means with one decimal."""
        return F.when(F.col("fits"), F.round(of(F.col("exact")), 1).cast("double")).otherwise(F.round(of(F.col("near")), 1))

    # F * 100 / C in hundredths, rounded half up with integer arithmetic.
    rate_h = F.expr("CASE WHEN C > 0 THEN (F * 20000 + C) div (2 * C) ELSE 0 END")
    pressure = F.when(F.col("near.P").isNull(), F.lit("nan (+nan)")).otherwise(
        F.format_string("%.1f (%s)", rounded(lambda m: m["P"]),
                        F.when(F.col("near.Pp").isNull(), "+nan").otherwise(
                            F.format_string("%+.1f", rounded(lambda m: m["P"] - m["Pp"])))))
    cards = agg.select(
        F.format_number(F.col("C"), 0).alias("v1"),
        F.format_number(F.col("D"), 0).alias("v2"),
        F.format_number(F.col("H"), 0).alias("v3"),
        F.format_string("%d (%+d)", F.col("F"), F.col("F") - F.col("Fp")).alias("v4"),
        F.concat(_fixed_2dp(rate_h), F.lit("%")).alias("v5"),
        pressure.alias("v6"),
    )
    titles = ["Containers (Live)", "Delivered", "Delayed/Hold", "Failures Δ", "Failure Rate", "Pressure Δ"]
    return cards.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(t).alias("title"), F.col(f"v{i}").alias("value"))
        for i, t in enumerate(titles, start=1)
    ])))


def _count_by(events: DataFrame, key: str) -> DataFrame:
    return events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("events"))


def _with_share(counts: DataFrame) -> DataFrame:
    """share_pct = events * 100 / total events over all groups.

    The total is a window over the grouped counts (one row per group), so no
    row of the event table moves for it and the events are read once.
    """
    total = F.sum("events").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.col("events") * 100.0 / total)


def events_by_stage(events: DataFrame) -> DataFrame:
    return _count_by(events, "event_type")


def shipping_line_share(events: DataFrame) -> DataFrame:
    return _with_share(_count_by(events, "shipping_line"))


def zone_utilization(events: DataFrame) -> DataFrame:
    return _with_share(_count_by(events, "zone"))


def status_distribution(events: DataFrame) -> DataFrame:
    return _count_by(events, "status")


def latest_movements(parsed: DataFrame, k: int = 25) -> DataFrame:
    """The k most recent events by event time (ties: sequence id, then newest arrival)."""
    order = [F.col("event_time").desc(), F.col("sequence_id").desc_nulls_last()] + newest_first()
    top = parsed.where(F.col("event_time").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "msg_partition", "msg_offset", "sequence_id", "container_id", "event_type", "event_time",
        "shipping_line", "zone", "status", "delay_hours", "system_pressure",
    )
