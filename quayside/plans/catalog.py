"""Every runnable job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import kpi_jobs, lifecycle_jobs, movement_jobs, quality_jobs, report_jobs, storage_jobs, tower_jobs

JOB_MODULES = (kpi_jobs, report_jobs, tower_jobs, lifecycle_jobs, quality_jobs, movement_jobs, storage_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Batch, storage and streaming-replay jobs that take (spark, data_dir)."""
    from quayside.streaming import jobs as stream_jobs

    found: dict[str, Callable] = {}
    for module in (*JOB_MODULES, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return found
