"""Building small parsed-event tables for tests."""

from __future__ import annotations

import datetime as dt

from quayside import model

BASE_TIME = dt.datetime(2026, 3, 2, 8, 0, 0)


def event(**fields) -> dict:
    """A made-up parsed event: all fields NULL except those given."""
    row = {f: None for f in model.PARSED_FIELDS}
    row.update(msg_partition=0, msg_offset=0, msg_timestamp=BASE_TIME)
    row.update(fields)
    return row


def parsed_frame(spark, rows: list[dict]):
    from pyspark.sql import types as T
    schema = T.StructType(
        [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
         T.StructField("msg_timestamp", T.TimestampType())] + list(model.EVENT_SCHEMA.fields))
    return spark.createDataFrame([tuple(r[f] for f in model.PARSED_FIELDS) for r in rows], schema)
