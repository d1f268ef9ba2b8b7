"""When and where the port was full: containers present per zone and hour, congested spells.

Both reduce the events to small tables first (one row per container and zone, one
per container and hour) and then work on hours, of which there are as many as the
history is long, whatever the traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.timecols import MICROS_PER_HOUR, utc_hour_start
from quayside.operators.lifecycle import SEQUENCE_ORDER
from quayside.session import checkpoint_root

LEAVING = ("GATE_OUT", "DELIVERED")
ONE_HOUR = dt.timedelta(hours=1)


def zone_stays(parsed: DataFrame) -> DataFrame:
    """(zone, arrived, left): one stay per container and zone, from its first to its last event there.

    A container that has neither passed the gate nor been delivered is still in the
    zone of its latest event, until the newest event of all.
    """
    here = F.col("event_time").isNotNull() & F.col("zone").isNotNull()
    per_zone = parsed.where(F.col("container_id").isNotNull()).groupBy("container_id", "zone").agg(
        F.min(F.when(here, F.col("event_time"))).alias("arrived"),
        F.max(F.when(here, F.struct(*SEQUENCE_ORDER))).alias("latest"),
        F.coalesce(F.bool_or(F.col("event_type").isin(*LEAVING)), F.lit(False)).alias("gone"),
    )
    checkpoint_root(parsed.sparkSession)
    per_zone = per_zone.checkpoint(eager=True)  # read again for the newest event
    newest = per_zone.select(F.max("latest.event_time")).scalar()
    container = Window.partitionBy("container_id")
    stays = per_zone.withColumns({
        "gone": F.max("gone").over(container),
        "is_latest": F.col("latest") == F.max("latest").over(container),
    })
    left = F.when(~F.col("gone") & F.col("is_latest"), newest).otherwise(F.col("latest.event_time"))
    return stays.where(F.col("arrived").isNotNull()).select("zone", "arrived", left.alias("left"))


def zone_occupancy_by_hour(parsed: DataFrame) -> DataFrame:
    """Containers present at some moment of each UTC hour, per zone; hours without any are left out.

    A sweep over the ends of the stays: one more from the hour of arrival, one less
    after the hour of leaving.  A stay of months adds two rows, not one per hour.
    """
    changes = zone_stays(parsed).select("zone", F.inline(F.array(
        F.struct(utc_hour_start(F.col("arrived")).alias("hour"), F.lit(1).alias("change")),
        F.struct((utc_hour_start(F.col("left")) + ONE_HOUR).alias("hour"), F.lit(-1).alias("change")))))
    by_hour = changes.groupBy("zone", "hour").agg(F.sum("change").alias("change"))
    zone = Window.partitionBy("zone").orderBy("hour")
    steps = by_hour.select("zone", "hour", F.sum("change").over(zone).alias("containers"), F.lead("hour").over(zone).alias("until"))
    return steps.where("containers > 0").select(
        "zone", F.explode(F.sequence("hour", F.col("until") - ONE_HOUR, F.lit(ONE_HOUR))).alias("hour_start"), "containers")


def congestion_episodes(enriched: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Unbroken spells of hours whose mean pressure is at least ``threshold``.

    Hours without events are passed over.  A container counts once in a spell,
    however many of its hours it was there.
    """
    seen = enriched.where(F.col("event_time").isNotNull() & F.col("system_pressure").isNotNull())
    per_container = seen.groupBy(utc_hour_start(F.col("event_time")).alias("hour"), "container_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("system_pressure").alias("pressure"), F.max("system_pressure").alias("peak"),
        F.count_if("is_bottleneck").alias("bottlenecks"))
    checkpoint_root(enriched.sparkSession)
    per_container = per_container.checkpoint(eager=True)  # read for the hours and for the containers in them
    hours = per_container.groupBy("hour").agg((F.sum("pressure") / F.sum("events") >= threshold).alias("is_high"))
    in_order = Window.orderBy("hour")  # one row per hour of history
    numbered = hours.select("hour", "is_high", F.count_if(~F.col("is_high")).over(in_order).alias("episode"),
                            F.lead("hour").over(in_order).isNull().alias("is_newest")).where("is_high")
    spells = numbered.groupBy("episode").agg(
        F.min("hour").alias("episode_start"), (F.max("hour") + ONE_HOUR).alias("episode_end"),
        F.count(F.lit(1)).alias("high_hours"), F.bool_or("is_newest").alias("ongoing"))
    caught = (per_container.join(numbered.select("hour", "episode"), "hour").groupBy("episode", "container_id")
              .agg(F.max("peak").alias("peak"), F.sum("events").alias("events"), F.sum("bottlenecks").alias("bottlenecks"))
              .groupBy("episode").agg(F.max("peak").alias("peak_pressure"), F.sum("events").alias("events"),
                                      F.count("container_id").alias("containers"), F.sum("bottlenecks").alias("bottleneck_events")))
    return spells.join(caught, "episode").select(
        "episode_start", "episode_end", "high_hours", "peak_pressure", "events", "containers", "bottleneck_events", "ongoing")
