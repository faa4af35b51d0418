"""The command-line runner lists the jobs and writes one job's result as Parquet."""

from __future__ import annotations

from scholarframe.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) >= 60
    assert any(line.startswith("publications_by_year: ") for line in listed)


def test_runs_a_job(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/cli_by_year"
    assert main(["publications_by_year", sf001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["year", "publications"]
    assert written.agg({"publications": "sum"}).first()[0] == spark.read.parquet(f"{sf001}/metadata.parquet").where("title IS NOT NULL").count()
