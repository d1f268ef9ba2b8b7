"""Control-tower windows and cards on short and empty inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.operators import tower

from events import event, parsed_frame


def _rows(n, **extra):
    """Made-up messages arriving one second apart over seven containers."""
    base = dt.datetime(2026, 3, 2)
    return [event(msg_partition=i % 3, msg_offset=i, msg_timestamp=base + dt.timedelta(seconds=i),
                  sequence_id=i, container_id=f"CONT_{i % 7:05d}", system_pressure=2.5 * (1 + i % 40),
                  status=["SUCCESS", "DELAYED", "FAILED", "HOLD"][i % 4],
                  event_type="DELIVERED" if i % 5 == 0 else "YARD_ENTER", **extra)
            for i in range(n)]


@pytest.mark.parametrize("n", [0, 1, 300, 450, 600, 3001])
def test_live_and_previous_windows(spark, n):
    df = parsed_frame(spark, _rows(n))
    live = sorted(r.msg_offset for r in tower.live_window(df, 300).collect())
    prev = sorted(r.msg_offset for r in tower.previous_window(df, 300).collect())
    assert live == list(range(max(0, n - 300), n))
    newest_600 = list(range(max(0, n - 600), n))
    assert prev == newest_600[:300]
    if n == 450:
        assert prev == list(range(0, 300)) and live == list(range(150, 450))


@pytest.mark.parametrize("n", [0, 1, 450, 3001])
def test_counts_match_python(spark, n):
    rows = _rows(n)
    got = tower.live_container_counts(parsed_frame(spark, rows), 300).first()
    live = rows[-300:] if n else []
    ids = {r["container_id"] for r in live}
    failed = {r["container_id"] for r in live if r["status"] == "FAILED"}
    assert got.containers == len(ids)
    assert got.failed == len(failed)
    assert got.delivered == len({r["container_id"] for r in live if r["event_type"] == "DELIVERED"})
    assert got.delayed == len({r["container_id"] for r in live if r["status"] in ("DELAYED", "HOLD")})
    assert got.failure_rate_pct == (len(failed) * 100.0 / len(ids) if ids else 0.0)


def test_one_container_failed_and_delayed_counts_in_both(spark):
    rows = [event(msg_offset=0, container_id="CONT_00001", status="FAILED"),
            event(msg_offset=1, container_id="CONT_00001", status="DELAYED")]
    got = tower.live_container_counts(parsed_frame(spark, rows), 300).first()
    assert (got.containers, got.failed, got.delayed) == (1, 1, 1)


def test_cards_format(spark):
    rows = _rows(3001)
    cards = {r.position: (r.title, r.value) for r in tower.control_tower_cards(parsed_frame(spark, rows), 300).collect()}
    assert [cards[i][0] for i in range(1, 7)] == ["Containers (Live)", "Delivered", "Delayed/Hold",
                                                  "Failures Δ", "Failure Rate", "Pressure Δ"]
    live, prev = rows[-300:], rows[-600:-300]
    f = len({r["container_id"] for r in live if r["status"] == "FAILED"})
    fp = len({r["container_id"] for r in prev if r["status"] == "FAILED"})
    assert cards[4][1] == f"{f} ({f - fp:+d})"
    assert cards[1][1] == "7"
    assert cards[5][1].endswith("%")


def test_cards_on_empty_input(spark):
    cards = {r.position: r.value for r in tower.control_tower_cards(parsed_frame(spark, []), 300).collect()}
    assert cards[1] == "0" and cards[4] == "0 (+0)" and cards[5] == "0.00%"


def test_thousands_separator_and_rate_rounding(spark):
    # Made-up window: 1,200 distinct containers, one of them failed.
    rows = [event(msg_offset=i, msg_timestamp=dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i),
                  container_id=f"CONT_{i:05d}", status="FAILED" if i == 0 else "SUCCESS", system_pressure=50.0)
            for i in range(1200)]
    cards = {r.position: r.value for r in tower.control_tower_cards(parsed_frame(spark, rows), 1200).collect()}
    assert cards[1] == "1,200"
    assert cards[5] == "0.08%"
    assert cards[6] == "50.0 (+0.0)"


def test_shares_sum_to_100(spark, sf_dir):
    from quayside.plans import tower_jobs
    for job in (tower_jobs.shipping_line_share, tower_jobs.zone_utilization):
        total = sum(r.share_pct for r in job(spark, sf_dir).collect())
        assert abs(total - 100.0) < 1e-9


@pytest.mark.parametrize("before, card", [(31.8, "45.1 (+13.3)"), (None, "45.1 (+nan)")])
def test_pressure_card_rounds_ties_up(spark, before, card):
    # The means are exactly 45.05 and 31.8, so the delta is exactly 13.25.
    rows = [event(msg_offset=i, msg_timestamp=dt.datetime(2026, 3, 2, 0, 0, i), system_pressure=p)
            for i, p in enumerate([before, before, 45.0, 45.1])]
    cards = {r.title: r.value for r in tower.control_tower_cards(parsed_frame(spark, rows), 2).collect()}
    assert cards["Pressure Δ"] == card


def test_pressure_card_with_a_very_large_value(spark):
    rows = [event(msg_offset=i, msg_timestamp=dt.datetime(2026, 3, 2, 0, 0, i), system_pressure=p) for i, p in enumerate([50.0, 1e20])]
    cards = {r.title: r.value for r in tower.control_tower_cards(parsed_frame(spark, rows), 1).collect()}
    assert cards["Pressure Δ"] == "100000000000000000000.0 (+100000000000000000000.0)"
