"""What each output of the event processor received in a run."""

from __future__ import annotations

import os
import time
import uuid
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from quayside.sources import changes, sinks
from quayside.streaming import pipeline as P

TABLES = ("flow_kpis", *P.KPI_PROJECTIONS)
PREVIEWS = ("enriched_events", *TABLES)
REPORT_SCHEMA = "kind string, output string, row_count long, first_window_start timestamp, last_window_end timestamp"


class RowCounts(StreamingQueryListener):
    """Adds up the rows that running queries observe, before any limit on what they show."""

    def __init__(self):
        self.rows: Counter = Counter()
        self.ended: set = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        for name, observed in event.progress.observedMetrics.items():
            self.rows[name] += observed.rows

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def wait_for(self, queries, seconds: float = 60) -> None:
        """Block until all events of the given queries, which have ended, have come in."""
        deadline = time.monotonic() + seconds
        while not {str(q.runId) for q in queries} <= self.ended:
            if time.monotonic() > deadline:
                raise TimeoutError("some queries have not reported their end")
            time.sleep(0.05)


def _summary(kind: str, output: str, rows: DataFrame) -> DataFrame:
    """Row count of an output, and its time span if it has windows."""
    windowed = "window_start" in rows.columns
    bounds = [F.min("window_start"), F.max("window_end")] if windowed else [F.lit(None).cast("timestamp")] * 2
    return rows.agg(F.lit(kind), F.lit(output), F.count(F.lit(1)), *bounds).toDF(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")])


def run_and_report(spark: SparkSession, source: str, root: str, checkpoints: str, trigger: dict, show=print) -> DataFrame:
    """Run the processor with all its tables and previews until ``trigger`` ends it; returns a row per output.

    The tables are counted as stored, over all runs; the previews as shown in this
    run, each flow window once.
    """
    counts, seen = RowCounts(), os.path.join(root, f"_shown-{uuid.uuid4().hex}")
    record = changes.changes_writer(seen, P.FLOW_KEYS)
    spark.streams.addListener(counts)
    try:
        queries = P.run_processor(spark, source, root, checkpoints, trigger=trigger, previews=PREVIEWS, show=show,
                                  record_flow=lambda batch, n: record(batch.select(*P.FLOW_KEYS, "window_end"), n))
        for query in queries:
            query.awaitTermination()
        counts.wait_for(queries)
    finally:
        spark.streams.removeListener(counts)
    parts = [_summary("table", name, sinks.read_batches(spark, os.path.join(root, name))) for name in TABLES]
    parts.append(_summary("preview", "flow_kpis", changes.read_latest(spark, seen, P.FLOW_KEYS)))
    shown = [("preview", name, counts.rows[f"preview_{name}"], None, None) for name in PREVIEWS if name != "flow_kpis"]
    return reduce(DataFrame.union, parts, spark.createDataFrame(shown, REPORT_SCHEMA))
