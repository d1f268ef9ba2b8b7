"""Forecast the port's pressure per hour from what was known before each day began.

Pressure follows the hour of the day and the day of the week.  The forecast for an
hour is a mean of the same hour on all earlier days, in which days a whole number of
weeks before count more.  Past days are forecast the same way, so that the result
shows how far to trust the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.timecols import MICROS_PER_HOUR, utc_date, utc_hour_start
from quayside.session import checkpoint_root

SAME_WEEKDAY = 30.0  # weight of a day whole weeks before; other days have 1


def hourly_pressure(parsed: DataFrame) -> DataFrame:
    """(hour_start, usable_from, events, pressure): event counts and summed pressure per hour.

    Events can be used from the first UTC day that began after they happened and were
    received, so late ones stand apart.  Stored once, as later steps read it repeatedly.
    """
    later = F.greatest(utc_date(F.col("event_time")), utc_date(F.col("msg_timestamp")))
    checkpoint_root(parsed.sparkSession)
    return (parsed.where(F.col("event_time").isNotNull() & F.col("system_pressure").isNotNull())
            .groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"), F.date_add(later, 1).alias("usable_from"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("system_pressure").alias("pressure"))).checkpoint(eager=True)


def _hour_of(day: Column, hour: Column) -> Column:
    return F.timestamp_micros((F.unix_date(day).cast("long") * 24 + hour) * MICROS_PER_HOUR)


def forecast_port_pressure(parsed: DataFrame, days_back: int = 6) -> DataFrame:
    """Mean and forecast pressure of every hour of the last day, ``days_back`` days before and the day after.

    day_before_pressure is the mean 24 hours earlier, to compare the forecast with.
    An hour of the day without any earlier events gets the forecast of all hours.
    """
    hours = hourly_pressure(parsed)
    last = hours.select(F.max(utc_date(F.col("hour_start")))).scalar()
    mean = (F.sum("pressure") / F.sum("events")).alias("mean")
    # Every row serves the forecasts of at most days_back + 2 days.
    first_use = F.greatest("usable_from", F.date_sub(last, days_back))
    known = (hours.where(F.col("usable_from") <= F.date_add(last, 1))
             .withColumn("day", F.explode(F.sequence(first_use, F.date_add(last, 1))))
             .groupBy("day", "hour_start").agg(mean))
    weight = F.when(F.date_diff("day", utc_date(F.col("hour_start"))) % 7 == 0, SAME_WEEKDAY).otherwise(1.0)
    hour = F.pmod(F.floor(F.unix_micros("hour_start") / MICROS_PER_HOUR), F.lit(24)).alias("hour")
    profile = known.groupBy("day", hour).agg(F.sum(weight * F.col("mean")).alias("weighted"), F.sum(weight).alias("weights"))
    wanted = (hours.select(F.max(utc_date(F.col("hour_start"))).alias("last"))
              .select(F.explode(F.sequence(F.date_sub("last", days_back), F.date_add("last", 1))).alias("day"))
              .select("day", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour")))
    day = Window.partitionBy("day")
    predicted = wanted.join(profile, ["day", "hour"], "left").select(
        _hour_of(F.col("day"), F.col("hour")).alias("hour_start"),
        F.coalesce(F.col("weighted") / F.col("weights"), F.sum("weighted").over(day) / F.sum("weights").over(day)).alias("predicted_pressure"))
    actual = hours.groupBy("hour_start").agg(mean)
    day_later = F.timestamp_micros(F.unix_micros("hour_start") + 24 * MICROS_PER_HOUR)
    return (predicted.join(actual.withColumnRenamed("mean", "actual_pressure"), "hour_start", "left")
            .join(actual.select(day_later.alias("hour_start"), F.col("mean").alias("day_before_pressure")), "hour_start", "left")
            .select("hour_start", "actual_pressure", "predicted_pressure", "day_before_pressure"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the forecast and of repeating the day before, per day (event_date NULL: of all days)."""
    def error(column: str) -> Column:
        return F.avg((F.col(column) - F.col("actual_pressure")) ** 2)
    both = forecast.where("actual_pressure IS NOT NULL AND day_before_pressure IS NOT NULL AND predicted_pressure IS NOT NULL")
    return both.rollup(utc_date(F.col("hour_start")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("hours"), error("predicted_pressure").alias("forecast_error"),
        error("day_before_pressure").alias("day_before_error")).where("hours > 0")
