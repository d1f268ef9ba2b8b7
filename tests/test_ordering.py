"""Global numbering on skewed keys: exact positions and balanced buckets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.movements import assign_identifiers
from quayside.operators.ordering import global_position, in_ordered_buckets, running_total


def _skewed(spark):
    # Made-up movements: a third share one timestamp, some have none.
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            t = base
        elif i % 97 == 0:
            t = None
        else:
            t = base + dt.timedelta(seconds=i * 7 % 5000)
        rows.append((i, t))
    return spark.createDataFrame(rows, "movement_id long, movement_time timestamp")


def _order():
    return [F.col("movement_time").asc_nulls_last(), F.col("movement_id").asc()]


def test_ordered_buckets_split_a_hot_timestamp(spark):
    df = _skewed(spark)
    bucketed = in_ordered_buckets(df, _order(), 16)
    sizes = [r["count"] for r in bucketed.groupBy("_bucket").count().collect()]
    assert len(sizes) >= 12 and sum(sizes) == 6000
    assert max(sizes) < 6000 / 4
    in_order = [r._bucket for r in bucketed.orderBy(*_order()).collect()]
    assert in_order == sorted(in_order)


@pytest.mark.parametrize("buckets", [None, 1, 16])
def test_positions_equal_row_number_with_nulls_last(spark, buckets):
    df = _skewed(spark)
    got = global_position(in_ordered_buckets(df, _order(), buckets), F.col("_bucket"), _order(), "pos")
    brute = df.withColumn("pos", F.row_number().over(Window.orderBy(*_order())))
    assert sorted(got.select("movement_id", "pos").collect()) == sorted(brute.select("movement_id", "pos").collect())


def test_identifiers_by_time_and_first_appearance(spark):
    # Made-up movements: a repeated load, a tie in time, a missing time and a missing unit.
    at = dt.datetime(2026, 3, 2, 8)
    rows = [(5, "U2", at), (5, "U2", at), (3, "U1", at), (9, "U3", None), (1, "U1", at + dt.timedelta(hours=1)),
            (2, None, at - dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "movement_id long, unit_number string, movement_time timestamp")
    got = {r.movement_id: (r.sequence_id, r.container_id) for r in assign_identifiers(df, 3).collect()}
    assert got == {2: (1, None), 3: (2, "CONT_00001"), 5: (3, "CONT_00002"), 1: (4, "CONT_00001"),
                   9: (5, "CONT_00003")}


def test_running_total_over_buckets(spark):
    df = spark.range(0, 3000).select(F.col("id"), (F.col("id") % 5).alias("v"))
    got = running_total(df, F.floor(F.col("id") / 250), [F.col("id")], F.col("v"), "total")
    brute = df.withColumn("total", F.sum("v").over(Window.orderBy("id")))
    assert sorted(got.select("id", "total").collect()) == sorted(brute.select("id", "total").collect())


def test_empty_inputs_give_empty_results(spark, small_dir):
    from quayside import model
    from quayside.operators import lifecycle, movements
    from quayside.sources import tables

    from events import parsed_frame

    stages = tables.read_stage_model(spark, small_dir)
    empty = parsed_frame(spark, [])
    assert lifecycle.stage_timeline(empty).count() == 0
    assert lifecycle.audit_lifecycle(empty, stages).count() == 0
    assert lifecycle.port_pressure(empty).count() == 0
    no_movements = spark.createDataFrame([], model.MOVEMENT_SCHEMA)
    assert movements.assign_identifiers(no_movements).count() == 0
