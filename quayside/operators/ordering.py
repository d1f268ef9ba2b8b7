"""Global positions and running totals without a single-partition window.

Numbering rows in one global order (``row_number() OVER (ORDER BY ...)``
with no PARTITION BY) moves every row through one task.  Instead rows are
split into ordered buckets: a bucket column that never decreases along the
order.  Rows are ranked (or summed) within their bucket in parallel, and each
bucket's offset is the running sum of the per-bucket totals, a table with one
row per bucket.

Buckets come either from the data's own scale (an hour of event time, a block
of sequence numbers) or from ``in_ordered_buckets``, which range-partitions the
rows on their full order key.  Because the key includes the tie-breaking
columns, those buckets stay balanced even when a third of all rows share one
timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_root


def running_total(df: DataFrame, bucket: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one in ``order``.

    ``bucket`` must be non-decreasing along ``order``, and ``order`` must be a
    total order (unique keys) for the result to be deterministic.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_v", value.cast("long"))
    totals = b.groupBy("_bucket").agg(F.sum("_v").alias("_n"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = b.withColumn("_within", F.sum("_v").over(w))
    return (
        ranked.join(offsets, "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_offset", "_within", "_v")
    )


def global_position(df: DataFrame, bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (a total order)."""
    return running_total(df, bucket, order, F.lit(1), name)


def in_ordered_buckets(df: DataFrame, order: list[Column], buckets: int | None = None) -> DataFrame:
    """The rows of ``df`` with ``_bucket``: a number that never decreases along ``order``.

    A bucket is a range partition, so Spark samples the boundaries and the plan
    is the same for any number of buckets: ``buckets``, or as many shuffle
    partitions as the data fills.  The rows are stored in the shared checkpoint
    folder, since a second evaluation could draw other boundaries, and every
    reader of the result has to see the same ones.
    """
    ranged = df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order)
    checkpoint_root(df.sparkSession)
    return ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
