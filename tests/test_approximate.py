"""Sketch-based and fitted queries against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside import model
from quayside.functions.timecols import utc_date
from quayside.operators import delay_model, sketches
from quayside.plans.inputs import parsed, stage_model
from quayside.sources import tables


def test_distinct_estimate_within_bounds(spark, sf_dir):
    events = parsed(spark, sf_dir)
    got = {(r.event_date, r.event_type): (r.events, r.containers_estimate)
           for r in sketches.approx_distinct_containers(events).collect()}
    exact = (events.where(F.col("container_id").isNotNull() & F.col("event_time").isNotNull())
             .groupBy(utc_date(F.col("event_time")).alias("d"), "event_type")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("container_id").alias("c")).collect())
    assert len(exact) == len(got)
    for r in exact:
        n, est = got[(r.d, r.event_type)]
        assert n == r.n
        assert abs(est - r.c) <= 0.05 * r.c and (r.c >= 10 or est == r.c)


def test_quantiles_within_rank_error(spark, sf_dir):
    events = parsed(spark, sf_dir)
    got = {r.event_type: r for r in sketches.stage_delay_quantiles(events).collect()}
    values = {}
    for r in events.where(F.col("event_type").isNotNull() & F.col("delay_hours").isNotNull()) \
                   .select("event_type", "delay_hours").collect():
        values.setdefault(r.event_type, []).append(r.delay_hours)
    for stage, vals in values.items():
        arr = np.array(vals)
        for q, v in ((0.5, got[stage].p50_delay_hours), (0.9, got[stage].p90_delay_hours)):
            assert v in vals
            assert (arr < v).mean() <= q + 0.01 and (arr <= v).mean() >= q - 0.01


def _brute_fit(x, y):
    """Newton's method on the raw 0/1 rows."""
    X = np.column_stack([np.ones_like(x), x])
    b = np.zeros(2)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(X @ b)))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-13:
            break
    return b


def test_fit_matches_brute_force_and_score_law(spark, sf_dir):
    events = parsed(spark, sf_dir)
    fits = {r.event_type: r for r in delay_model.fit_delay_model(events, stage_model(spark, sf_dir)).collect()}
    rows = (events.where(F.col("event_type").isin(*model.STAGES) & F.col("system_pressure").isNotNull()
                         & F.col("status").isin(*model.STATUSES))
            .select("event_type", "system_pressure", "status").collect())
    for stage in model.STAGES:
        data = [r for r in rows if r.event_type == stage]
        fit = fits[stage]
        assert fit.events == len(data)
        y = np.array([1.0 if r.status == "DELAYED" else 0.0 for r in data])
        x = np.array([r.system_pressure / 100.0 for r in data])
        assert fit.delayed_events == int(y.sum())
        if 0 < y.sum() < len(y):
            a, b = _brute_fit(x, y)
            assert fit.intercept == pytest.approx(a, rel=1e-6, abs=1e-8)
            assert fit.slope == pytest.approx(b, rel=1e-6, abs=1e-8)
            p = 1 / (1 + np.exp(-(fit.intercept + fit.slope * x)))
            assert p.mean() == pytest.approx(y.mean(), abs=1e-9)
        else:
            assert fit.intercept is None and fit.slope is None


def _outcomes(spark, stage, points):
    """Made-up outcomes: (pressure, status) pairs for one stage."""
    return spark.createDataFrame([(stage, p, st) for p, st in points],
                                 "event_type string, system_pressure double, status string")


@pytest.mark.parametrize("points", [
    [(10.0, "SUCCESS"), (20.0, "FAILED")],                                  # no delays
    [(10.0, "DELAYED"), (20.0, "DELAYED")],                                 # only delays
    [(30.0, "DELAYED"), (30.0, "SUCCESS"), (30.0, "HOLD")],                 # one pressure value
    [(10.0, "SUCCESS"), (20.0, "SUCCESS"), (30.0, "DELAYED")],              # separable
    [(10.0, "SUCCESS"), (20.0, "SUCCESS"), (20.0, "DELAYED"), (30.0, "DELAYED")],  # quasi-separable
])
def test_fit_is_null_without_a_maximum(spark, small_dir, points):
    stages = tables.read_stage_model(spark, small_dir)
    fit = delay_model.fit_delay_model(_outcomes(spark, "YARD_ENTER", points), stages).first()
    assert fit.events == len(points) and fit.intercept is None and fit.slope is None


def test_fit_with_many_distinct_pressures(spark, small_dir):
    # Made-up continuous pressures: every row has its own x, so no grouping bounds the rows.
    import random
    rng = random.Random(3)
    points = []
    for _ in range(4000):
        p = rng.uniform(0, 100)
        points.append((p, "DELAYED" if rng.random() < 1 / (1 + math.exp(-(-2 + 3 * p / 100))) else "SUCCESS"))
    stages = tables.read_stage_model(spark, small_dir)
    fit = delay_model.fit_delay_model(_outcomes(spark, "GATE_OUT", points), stages).first()
    x = np.array([p / 100 for p, _ in points])
    y = np.array([1.0 if s == "DELAYED" else 0.0 for _, s in points])
    a, b = _brute_fit(x, y)
    assert fit.intercept == pytest.approx(a, rel=1e-6) and fit.slope == pytest.approx(b, rel=1e-6)


@pytest.mark.parametrize("groups", [
    # Made-up (pressure, events, delayed) groups: a jump from never to always, and outliers at the far end.
    [(10, 500, 0), (49, 500, 1), (51, 500, 499), (90, 500, 500)],
    [(0, 1000, 1), (1, 1000, 999), (100, 3, 2)],
])
def test_fit_of_steep_slopes_reaches_the_maximum(spark, small_dir, groups):
    points = [(float(p), "DELAYED" if i < k else "SUCCESS") for p, n, k in groups for i in range(n)]
    stages = tables.read_stage_model(spark, small_dir)
    fit = delay_model.fit_delay_model(_outcomes(spark, "GATE_OUT", points), stages).first()
    x, n, k = np.array(groups, float).T
    residual = k - n / (1 + np.exp(-(fit.intercept + fit.slope * x / 100)))
    assert residual.sum() == pytest.approx(0, abs=1e-6) and (residual * x).sum() == pytest.approx(0, abs=1e-4)


def test_unfinished_fit_is_an_error(spark, small_dir):
    points = [(p, s) for p in (10.0, 20.0, 70.0) for s in ("DELAYED", "SUCCESS", "SUCCESS")] + [(70.0, "DELAYED")]
    stages = tables.read_stage_model(spark, small_dir)
    with pytest.raises(RuntimeError, match="GATE_OUT"):
        delay_model.fit_delay_model(_outcomes(spark, "GATE_OUT", points), stages, max_iterations=1)
