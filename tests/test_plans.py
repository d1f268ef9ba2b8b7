"""Physical plans: no Python in the hot paths, pruned scans, no global windows over events."""

from __future__ import annotations

import re

import pytest

from quayside.plans import kpi_jobs, lifecycle_jobs, report_jobs, tower_jobs


DECODING = "explode(array(from_json("  # as plans show it


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    kpi_jobs.flow_kpis, kpi_jobs.executive_kpis, kpi_jobs.priority_worklist, report_jobs.daily_port_summary,
    tower_jobs.control_tower_cards, lifecycle_jobs.stage_timeline, lifecycle_jobs.audit_lifecycle,
    lifecycle_jobs.port_pressure,
])
def test_no_python_evaluation(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_unused_envelope_columns(spark, sf_dir):
    plan = _plan(tower_jobs.events_by_stage(spark, sf_dir))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "value:binary" in schema
    for unused in ("key:", "topic:", "timestamp:", "timestampType:"):
        assert unused not in schema


def test_json_decoded_once_per_row(spark, sf_dir):
    plan = _plan(kpi_jobs.flow_kpis(spark, sf_dir))
    assert plan.count("from_json(") == plan.count(DECODING) == 1


@pytest.mark.parametrize("job", [lifecycle_jobs.stage_timeline, lifecycle_jobs.audit_lifecycle])
def test_sequence_windows_are_split_by_bucket(spark, sf_dir, job):
    # A window's line ends with its partition columns and its order.
    windows = [re.search(r"\], \[([^\[\]]*)\], \[[^\[\]]*\]$", line).group(1)
               for line in _plan(job(spark, sf_dir)).splitlines() if " Window [" in line]
    # The carry between buckets runs over one row per container and bucket; rows are split further.
    assert any("_bucket" in columns for columns in windows)
    assert all("container_id" in columns for columns in windows)


def _formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _batch_jobs():
    from quayside.plans import kpi_jobs, lifecycle_jobs, quality_jobs, report_jobs, tower_jobs
    for module in (kpi_jobs, report_jobs, tower_jobs, lifecycle_jobs, quality_jobs):
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                yield name, fn


@pytest.mark.parametrize("name,job", list(_batch_jobs()))
def test_topic_decoded_at_most_once(spark, small_dir, name, job):
    plan = _formatted(job(spark, small_dir))
    assert plan.count(DECODING) <= 1, name
