"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from quayside.plans.__main__ import main


def test_list_names_every_job(capsys):
    main(["--list"])
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert "flow_kpis" in names and "control_tower_cards" in names and len(names) >= 60


def test_runs_a_job_to_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="quayside-cli-"), "status")
    main(["status_distribution", small_dir, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.events > 0 for r in rows)
