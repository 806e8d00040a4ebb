"""The command line lists jobs, runs one into Parquet, and runs the whole refresh."""

from __future__ import annotations

import tempfile

from lodgeflow.__main__ import available_jobs, main
from lodgeflow.plans import jobs


def test_jobs_are_listed(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "occupancy_rate_monthly" in names and "refresh_warehouse" in names
    assert set(names) == set(available_jobs())


def test_run_writes_the_job_result(spark, data_dir):
    out = f"{tempfile.mkdtemp(prefix='lodgeflow-cli-')}/occupancy"
    tables = str(data_dir / "sf0.001")
    assert main(["run", "occupancy_rate_monthly", "--tables", tables, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    expected = jobs.occupancy_rate_monthly(spark, tables)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_unknown_job_is_refused(spark):
    assert main(["run", "no_such_job", "--tables", "x", "--out", "y"], spark=spark) == 2


def test_job_options(spark, data_dir):
    out = f"{tempfile.mkdtemp(prefix='lodgeflow-cli-')}/defaults"
    command = ["run", "apply_defaults", "--tables", str(data_dir / "sf0.001"), "--out", out]
    assert main(command, spark=spark) == 2
    assert main([*command, "--load-time", "2026-03-04T05:06:07"], spark=spark) == 0
    stamps = spark.read.parquet(out).select("last_modified_timestamp").distinct().collect()
    assert [row[0] for row in stamps] == ["2026-03-04 05:06:07"]


def test_refresh_prints_every_table(spark, data_dir, capsys):
    warehouse = tempfile.mkdtemp(prefix="lodgeflow-cli-wh-")
    assert main(["refresh", "--sources", str(data_dir / "sf0.001"), "--warehouse", warehouse], spark=spark) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 14 and lines[0].startswith("raw_apartments\t")
