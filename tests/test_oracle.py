"""Each query (batch, storage and streaming replays) against its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from quayside.operators.sql import oracle_queries
from quayside.plans.catalog import jobs

from frames import assert_same_rows, duck_rows, spark_rows

STATEMENTS = oracle_queries()
JOBS = jobs()


def test_every_statement_names_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, duck, sf_dir, name):
    df = JOBS[name](spark, sf_dir)
    cols, got = spark_rows(df)
    ecols, expected = duck_rows(duck, STATEMENTS[name])
    assert cols == ecols, f"columns {cols} != {ecols}"
    assert_same_rows(got, expected, cols)
