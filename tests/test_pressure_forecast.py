"""The pressure forecast: what it may know, a small case by hand, and its errors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators import pressure_forecast as P
from quayside.sources import tables
from quayside.sources.messages import read_parsed_events

from events import event, parsed_frame

MONDAY = dt.datetime(2026, 3, 2)


def forecast(spark, events):
    """Forecast of made-up events, each given as (days and hours after Monday, pressure, days until received)."""
    rows = [event(msg_offset=i, event_time=MONDAY + dt.timedelta(days=d, hours=h), system_pressure=p,
                  msg_timestamp=MONDAY + dt.timedelta(days=d + late, hours=h)) for i, (d, h, p, late) in enumerate(events)]
    return {r.hour_start: r for r in P.forecast_port_pressure(parsed_frame(spark, rows)).collect()}


def test_small_case(spark):
    found = forecast(spark, [(0, 5, 10.0, 0), (0, 5, 30.0, 0), (1, 5, 50.0, 0), (1, 5, 90.0, 2), (7, 6, 60.0, 0)])
    at = lambda day, hour: found[MONDAY + dt.timedelta(days=day, hours=hour)]
    assert len(found) == 192 and min(found) == MONDAY + dt.timedelta(days=1)
    assert at(1, 5).predicted_pressure == at(1, 9).predicted_pressure == 20.0  # no other hour is known yet
    assert (at(1, 5).actual_pressure, at(1, 5).day_before_pressure) == (70.0, 20.0)
    assert at(2, 5).predicted_pressure == 35.0  # the late event is not there yet
    assert at(4, 5).predicted_pressure == 45.0
    assert at(7, 5).predicted_pressure == pytest.approx((30 * 20 + 70) / 31)
    assert at(8, 6).predicted_pressure == 60.0 and at(8, 6).actual_pressure is None
    assert forecast(spark, []) == {}
    first = forecast(spark, [(0, 5, 10.0, 0)])
    assert {r.predicted_pressure for h, r in first.items() if h < MONDAY + dt.timedelta(days=1)} == {None}


def test_later_events_change_nothing_and_errors_are_low(spark, sf_dir):
    parsed = read_parsed_events(spark, tables.table_path(sf_dir, "container_messages"))
    found = P.forecast_port_pressure(parsed)
    total = P.forecast_errors(found).where("event_date IS NULL").first()
    assert total.hours >= 100 and total.forecast_error <= 0.5 * total.day_before_error
    day = found.select(F.max("hour_start")).first()[0].replace(hour=0) - dt.timedelta(days=3)
    unknown = F.greatest("event_time", "msg_timestamp") >= F.lit(day)
    changed = P.forecast_port_pressure(parsed.withColumn("system_pressure", F.when(unknown, 99.0).otherwise(F.col("system_pressure"))))
    values = lambda df: [r[0] for r in df.where((F.col("hour_start") >= day) & (F.col("hour_start") < day + dt.timedelta(days=1)))
                         .orderBy("hour_start").select("predicted_pressure").collect()]
    assert values(changed) == pytest.approx(values(found)) and len(values(found)) == 24
