"""Moves, stays and spells on small made-up histories: worked by hand or against a brute-force version."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from quayside import model
from quayside.functions.features import enrich
from quayside.operators import congestion, journeys
from quayside.sources import tables

from events import event, parsed_frame

T0 = dt.datetime(2026, 3, 2)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def stage_model(spark, small_dir):
    return tables.read_stage_model(spark, small_dir)


def moves(rng, containers, n, stages):
    """Made-up events: most belong to the first container, many share a time."""
    return [event(msg_offset=i, msg_timestamp=T0 + i * HOUR / 60, container_id=rng.choice(containers + containers[:1] * 8),
                  event_type=rng.choice(stages), event_time=T0 + rng.randrange(n) * HOUR / 2, zone=rng.choice(model.ZONES[:3]))
            for i in range(n)]


def in_order(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["event_time"], r["msg_timestamp"], r["msg_partition"], r["msg_offset"])):
        found[r["container_id"]].append(r)
    return found


@pytest.mark.parametrize("buckets", [1, 5, 60])
def test_transitions_of_a_hot_container_cross_buckets(spark, stage_model, buckets):
    rows = moves(random.Random(buckets), ["A", "B", "C"], 200, [*model.STAGES[:4], "OTHER"])
    expected = Counter()
    for path in in_order(rows).values():
        stages = [None, *[r["event_type"] for r in path], None]
        expected.update(zip(stages, stages[1:]))
    found = journeys.stage_transitions(parsed_frame(spark, rows), stage_model, buckets).collect()
    assert {(r.from_stage, r.to_stage): r.transitions for r in found} == expected
    into, out = Counter(), Counter()
    for r in found:
        into[r.to_stage] += r.transitions
        out[r.from_stage] += r.transitions
    assert into == out


def test_transition_times_and_plan(spark, stage_model):
    s = model.STAGES
    rows = [event(msg_offset=i, container_id=c, event_type=t, event_time=T0 + h * HOUR)
            for i, (c, t, h) in enumerate([("A", s[0], 0), ("A", s[1], 2), ("A", s[3], 3), ("B", s[0], 0), ("B", s[1], 5), ("C", s[7], 1)])]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in journeys.stage_transitions(parsed_frame(spark, rows), stage_model).collect()}
    assert found == {
        (None, s[0]): (2, 2, None, None, True), (s[0], s[1]): (2, 2, 3.5, 5.0, True), (s[1], s[3]): (1, 1, 1.0, 1.0, False),
        (s[3], None): (1, 1, None, None, False), (s[1], None): (1, 1, None, None, False),
        (None, s[7]): (1, 1, None, None, False), (s[7], None): (1, 1, None, None, True)}


def test_journeys_end_at_the_first_delivery(spark, stage_model):
    rows = moves(random.Random(1), [f"C{i}" for i in range(30)], 300, [model.STAGES[0], model.DELIVERED])
    expected, hours = Counter(), defaultdict(list)
    for path in in_order(rows).values():
        stages = [r["event_type"] for r in path]
        if model.DELIVERED in stages:
            end = stages.index(model.DELIVERED)
            journey = " > ".join(stages[:end + 1])
            expected[journey] += 1
            hours[journey].append((path[end]["event_time"] - path[0]["event_time"]) / HOUR)
    found = journeys.common_journeys(parsed_frame(spark, rows), stage_model).collect()
    assert {r.journey: r.containers for r in found} == expected
    assert all(r.avg_hours == pytest.approx(sum(hours[r.journey]) / r.containers) for r in found)
    assert sum(r.share_pct for r in found) == pytest.approx(100) and not any(r.planned for r in found)


def test_forecast_sums_the_remaining_stages(spark, stage_model):
    s = model.STAGES
    hours = {s[5]: 4, s[6]: 2, s[7]: 3}
    rows = [event(msg_offset=i, container_id="done", event_type=t, event_time=T0 + 9 * HOUR, actual_duration_hours=h)
            for i, (t, h) in enumerate(hours.items())]
    rows += [event(msg_offset=10, container_id="soon", event_type=s[6], event_time=T0 + 7 * HOUR),
             event(msg_offset=11, container_id="late", event_type=s[5], event_time=T0),
             event(msg_offset=12, container_id="open", event_type=s[2], event_time=T0)]
    found = {r.container_id: tuple(r)[1:] for r in journeys.delivery_forecast(parsed_frame(spark, rows), stage_model).collect()}
    assert found == {
        "soon": (T0 + 7 * HOUR, s[7], 1, 3.0, T0 + 10 * HOUR, False), "late": (T0, s[6], 2, 5.0, T0 + 5 * HOUR, True),
        "open": (T0, s[3], 5, None, None, None)}


def test_occupancy_equals_a_count_hour_by_hour(spark):
    rows = moves(random.Random(2), [f"C{i}" for i in range(12)], 60, ["YARD_ENTER", "YARD_ENTER", "GATE_OUT"])
    newest, expected = max(r["event_time"] for r in rows), Counter()
    for path in in_order(rows).values():
        gone = any(r["event_type"] == "GATE_OUT" for r in path)
        for zone in {r["zone"] for r in path}:
            times = [r["event_time"] for r in path if r["zone"] == zone]
            left = newest if not gone and path[-1]["zone"] == zone else times[-1]
            hour = times[0].replace(minute=0)
            while hour <= left:
                expected[zone, hour] += 1
                hour += HOUR
    found = congestion.zone_occupancy_by_hour(parsed_frame(spark, rows)).collect()
    assert {(r.zone, r.hour_start): r.containers for r in found} == expected


def test_spells_pass_over_hours_without_events(spark):
    pressures = {0: [80.0, 60.0], 1: [90.0], 4: [70.0, 75.0], 5: [69.0], 9: [100.0]}
    rows = [event(msg_offset=10 * h + i, container_id=c, event_time=T0 + h * HOUR + i * HOUR / 4, system_pressure=p, delay_hours=h * 20)
            for h, ps in pressures.items() for i, (p, c) in enumerate(zip(ps, ("A", None)))]
    found = congestion.congestion_episodes(enrich(parsed_frame(spark, rows))).orderBy("episode_start").collect()
    assert [tuple(r) for r in found] == [(T0, T0 + 5 * HOUR, 3, 90.0, 5, 1, 2, False), (T0 + 9 * HOUR, T0 + 10 * HOUR, 1, 100.0, 1, 1, 1, True)]


def test_no_events_give_no_rows(spark, stage_model):
    none = parsed_frame(spark, [])
    for found in (journeys.stage_transitions(none, stage_model), journeys.common_journeys(none, stage_model),
                  journeys.delivery_forecast(none, stage_model), congestion.zone_occupancy_by_hour(none),
                  congestion.congestion_episodes(enrich(none))):
        assert found.collect() == []
