"""Comparing a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 if not isinstance(v, (dict, list)) else (False, "c", str(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str], rel: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    bad = []
    for ra, re in zip(a_sorted, e_sorted):
        for c, va, ve in zip(columns, ra, re):
            if not _close(va, ve, rel):
                bad.append((c, va, ve, ra, re))
                break
        if len(bad) >= 5:
            break
    assert not bad, "mismatches:\n" + "\n".join(f"  {c}: {va!r} != {ve!r}\n    got {ra}\n    exp {re}"
                                               for c, va, ve, ra, re in bad)
