"""Folders that appear whole or not at all, on any file system Spark can reach."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    fs, found = _open(spark, path)
    return fs.exists(found)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, found = _open(spark, path)
    return fs.exists(found) and fs.getFileStatus(found).isFile()


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers n of the folders called ``prefix`` n below ``path``, in order."""
    fs, found = _open(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(found)] if fs.exists(found) else []
    return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))


def publish(df: DataFrame, path: str) -> bool:
    """Store ``df`` as the folder ``path``; returns whether it was not there before.

    The rows are written under a name of their own, which then becomes ``path``, so
    an attempt that fails is never read.  A folder that exists is left as it is: the
    rows are computed, because a stateful stream keeps only what is read, and dropped.
    """
    spark = df.sparkSession
    if exists(spark, path):
        df.write.format("noop").mode("append").save()
        return False
    attempt = os.path.join(os.path.dirname(path), f"_attempt-{uuid.uuid4().hex}")
    df.write.parquet(attempt)
    fs, source = _open(spark, attempt)
    if not fs.rename(source, _open(spark, path)[1]):
        raise OSError(f"cannot rename {attempt} to {path}")
    return True


class OwnFolders:
    """Removes folders that this object published, once others have taken their place."""

    def __init__(self):
        self.paths: list[str] = []

    def publish(self, df: DataFrame, path: str) -> None:
        if publish(df, path):
            self.paths.append(path)

    def remove(self, spark: SparkSession, superseded) -> None:
        """Remove the own folders for which ``superseded(path)`` holds."""
        for path in filter(superseded, self.paths[:]):
            fs, found = _open(spark, path)
            fs.delete(found, True)
            self.paths.remove(path)
