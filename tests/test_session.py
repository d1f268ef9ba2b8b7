"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from quayside import session
from quayside.session import checkpoint_root, new_run_dir


def test_run_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir().rstrip("/").startswith(root.rstrip("/")) or \
        root.rstrip("/") in spark.sparkContext.getCheckpointDir()
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_cluster_without_shared_folder_is_an_error():
    from types import SimpleNamespace

    import pytest

    unset = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(getConf=lambda: unset, getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError):
        session.checkpoint_root(SimpleNamespace(sparkContext=context, conf=unset))


def test_run_folders_name_the_default_file_system(spark, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: "/tmp/shared")
    assert new_run_dir(spark, "job").startswith("/tmp/shared/runs/job-")
    hadoop = spark._jsc.hadoopConfiguration()
    before = hadoop.get("fs.defaultFS")
    hadoop.set("fs.viewfs.mounttable.cluster.link./tmp", "file:///tmp")
    hadoop.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert new_run_dir(spark, "job").startswith("viewfs://cluster/tmp/shared/runs/job-")
    finally:
        hadoop.set("fs.defaultFS", before)
