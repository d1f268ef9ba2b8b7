"""Approximate distinct counts and quantiles for very large histories.

Distinct containers use a HyperLogLog sketch (``hll_sketch_agg``): each task
builds a fixed-size sketch per group and sketches merge after the shuffle, so
memory per group stays bounded however many events a group holds.  With
``lg_config_k = 16`` the relative standard error is about 0.4 percent, and
small groups are kept as exact coupon lists, so counts below a few thousand
come out exact.  Quantiles use ``percentile_approx`` with an accuracy of
10,000 (rank error at most 1/10,000 of the group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.timecols import utc_date

HLL_LG_CONFIG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct_containers(parsed: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Events and approximate distinct containers per UTC day and stage."""
    rows = parsed.where(F.col("container_id").isNotNull() & F.col("event_time").isNotNull())
    agg = rows.groupBy(utc_date(F.col("event_time")).alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("container_id", lg_config_k).alias("_sketch"),
    )
    return agg.select("event_date", "event_type", "events",
                      F.hll_sketch_estimate("_sketch").alias("containers_estimate"))


def stage_delay_quantiles(parsed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Events and approximate median and 90th percentile of delay hours per stage."""
    rows = parsed.where(F.col("event_type").isNotNull() & F.col("delay_hours").isNotNull())
    agg = rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay_hours", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("event_type", "events",
                      F.col("_q")[0].cast("int").alias("p50_delay_hours"),
                      F.col("_q")[1].cast("int").alias("p90_delay_hours"))
