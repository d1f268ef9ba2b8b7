"""Per-stage logistic model of delay against port pressure.

P(delayed) = 1 / (1 + exp(-(a + b x))) with x = pressure / 100, fitted by
maximum likelihood on observed outcomes.  Events are first reduced to counts
per (stage, x): the number of events and of delayed events.  The fit is
Newton's method (iteratively reweighted least squares): each iteration is one
Spark aggregation that sums the gradient and Hessian terms of every stage over
that count table, with the current parameters joined in as a small broadcast
table.  The driver only solves a 2 x 2 system per stage, so no stage's rows
ever gather in one task, however many distinct pressures it has.

The maximum does not exist when a stage has no delays, only delays, a single
pressure value, or pressures that separate delayed from other outcomes; the
parameters are then NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import model
from quayside.session import checkpoint_root

MAX_ITERATIONS = 100
TOLERANCE = 1e-9
LIKELIHOOD_ROUNDING = 1e-10  # relative difference of two likelihoods that counts as none

FIT_COLUMNS = ["event_type", "events", "delayed_events", "intercept", "slope"]


def outcome_counts(parsed: DataFrame, stage_model: DataFrame) -> DataFrame:
    """(event_type, x, n, k): events and delayed events per stage and pressure."""
    rows = (parsed.where(F.col("system_pressure").isNotNull() & F.col("status").isin(*model.STATUSES))
            .join(stage_model.select(F.col("stage").alias("event_type")), "event_type"))
    return rows.groupBy("event_type", (F.col("system_pressure") / 100.0).alias("x")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == model.DELAYED).alias("k"),
    )


def _stage_summary(counts: DataFrame) -> DataFrame:
    """Per stage: totals, the x ranges of delayed and of other outcomes, and start sums.

    The start sums give a weighted least-squares line through the smoothed
    empirical logits, log((k + 0.5) / (n - k + 0.5)), a close first guess
    from which Newton's method needs only a few iterations.
    """
    x, n, k = F.col("x"), F.col("n"), F.col("k")
    z = F.log((k + F.lit(0.5)) / (n - k + F.lit(0.5)))
    return counts.groupBy("event_type").agg(
        F.sum(n * x).alias("s_x"), F.sum(n * x * x).alias("s_xx"),
        F.sum(n * z).alias("s_z"), F.sum(n * x * z).alias("s_xz"),
        F.sum("n").alias("events"),
        F.sum("k").alias("delayed_events"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"),
        F.min(F.when(F.col("k") > 0, x)).alias("pos_min"), F.max(F.when(F.col("k") > 0, x)).alias("pos_max"),
        F.min(F.when(F.col("n") > F.col("k"), x)).alias("neg_min"),
        F.max(F.when(F.col("n") > F.col("k"), x)).alias("neg_max"),
    )


def _has_maximum(r) -> bool:
    if r.delayed_events == 0 or r.delayed_events == r.events or r.x_min == r.x_max:
        return False
    separated = r.pos_max <= r.neg_min or r.neg_max <= r.pos_min
    return not separated


def _start(r) -> list[float]:
    """Weighted least-squares intercept and slope of the smoothed logits."""
    n = float(r.events)
    det = n * r.s_xx - r.s_x * r.s_x
    if det <= 0:
        share = r.delayed_events / r.events
        return [math.log(share / (1.0 - share)), 0.0]
    b = (n * r.s_xz - r.s_x * r.s_z) / det
    return [(r.s_z - b * r.s_x) / n, b]


def _newton_sums(counts: DataFrame, params: DataFrame) -> DataFrame:
    """Log-likelihood, gradient and Hessian sums per stage at the given parameters."""
    x, n, k = F.col("x"), F.col("n"), F.col("k")
    logit = F.col("a") + F.col("b") * x
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    log_odds_sum = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))  # log(1 + exp(logit))
    w = n * p * (F.lit(1.0) - p)
    r = k - n * p
    return counts.join(F.broadcast(params), "event_type").groupBy("event_type").agg(
        F.sum(k * logit - n * log_odds_sum).alias("likelihood"),
        F.sum(r).alias("g0"), F.sum(r * x).alias("g1"),
        F.sum(w).alias("h00"), F.sum(w * x).alias("h01"), F.sum(w * x * x).alias("h11"),
    )


def _newton_step(g) -> tuple[float, float] | None:
    """The full step from the point where ``g`` was summed; None where the Hessian is numerically singular."""
    det = g.h00 * g.h11 - g.h01 * g.h01
    if det <= 0 or not math.isfinite(det):
        return None
    return (g.h11 * g.g0 - g.h01 * g.g1) / det, (g.h00 * g.g1 - g.h01 * g.g0) / det


def fit_delay_model(parsed: DataFrame, stage_model: DataFrame, max_iterations: int = MAX_ITERATIONS,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """Per stage: events, delayed events, and the fitted intercept and slope.

    A Newton step that lowers the likelihood is halved until it doesn't.  Both
    parameters are NULL where no maximum exists; a stage that has one but is not
    fitted within ``max_iterations`` raises an error.
    """
    spark = parsed.sparkSession
    checkpoint_root(spark)
    # Read once per Newton iteration: stored so the events are decoded once.
    counts = outcome_counts(parsed, stage_model).checkpoint(eager=True)
    summary = {r.event_type: r for r in _stage_summary(counts).collect()}
    tried = {stage: _start(r) for stage, r in summary.items() if _has_maximum(r)}
    reached, fitted = {}, {}  # reached: the best point so far, its likelihood and the step tried from it
    for _ in range(max_iterations):
        if not tried:
            break
        table = spark.createDataFrame([(s, *tried[s]) for s in sorted(tried)], "event_type string, a double, b double")
        for g in _newton_sums(counts, table).collect():
            stage, step = g.event_type, _newton_step(g)
            point, likelihood, last_step = reached.get(stage, (None, -math.inf, None))
            if step and g.likelihood >= likelihood - LIKELIHOOD_ROUNDING * abs(g.likelihood):
                point = tried[stage]
                reached[stage] = point, g.likelihood, step
            elif point:
                step = last_step[0] / 2, last_step[1] / 2
                reached[stage] = point, likelihood, step
            else:  # too steep a start: begin from the stage's mean probability
                share = summary[stage].delayed_events / summary[stage].events
                tried[stage] = [math.log(share / (1.0 - share)), 0.0]
                continue
            tried[stage] = [v + d for v, d in zip(point, step)]
            if max(map(abs, step)) < tolerance * (1.0 + max(map(abs, tried[stage]))):
                fitted[stage] = tried.pop(stage)
    if tried:
        raise RuntimeError(f"delay model not fitted after {max_iterations} iterations: {', '.join(sorted(tried))}")
    rows = [(stage, int(r.events), int(r.delayed_events), *fitted.get(stage, (None, None)))
            for stage, r in summary.items()]
    return spark.createDataFrame(
        rows, "event_type string, events long, delayed_events long, intercept double, slope double")
