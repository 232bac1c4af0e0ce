"""The command-line runner lists jobs and writes a job's result."""

import os
import tempfile

from courierlens.__main__ import main
from tests.conftest import data_root


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert "revenue_windows" in capsys.readouterr().out


def test_cli_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "zones")
    assert main(["orders_by_zone", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_rejects_an_unknown_job():
    assert main(["no_such_job", "folder"]) == 2
