"""Backfilling the KPI tables: what is loaded equals the batch KPI tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from quayside.functions.features import enrich
from quayside.plans import storage_jobs
from quayside.sources import sinks, tables
from quayside.sources.messages import parse_events, read_messages

from frames import assert_same_rows, spark_rows


def test_backfill_loads_the_five_tables(spark, small_dir):
    run = tempfile.mkdtemp(prefix="quayside-backfill-")
    out = os.path.join(run, "tables")
    src = tables.table_path(small_dir, "container_messages")
    storage_jobs.backfill(spark, src, os.path.join(run, "staging"), sinks.parquet_table_writer(out))
    expected = storage_jobs.kpi_tables(enrich(parse_events(read_messages(spark, src))))
    for name, df in expected.items():
        cols, exp = spark_rows(df)
        _, got = spark_rows(spark.read.parquet(os.path.join(out, name)).select(*cols))
        assert_same_rows(got, exp, cols)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.parquet_table_writer(out)(expected["flow_kpis"].limit(0), "flow_kpis")
    assert not spark.read.parquet(os.path.join(out, "flow_kpis")).isEmpty()
    assert "window_start" not in spark.read.parquet(os.path.join(out, "flow_kpis")).columns
    assert "kpi_category" not in spark.read.parquet(os.path.join(out, "executive_kpis")).columns
