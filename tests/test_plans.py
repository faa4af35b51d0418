"""Plan shape: built-in expressions only, partitioned windows, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from scholarframe.operators.cleaning import clean_metadata
from scholarframe.plans import keyword_jobs as kj
from scholarframe.plans import metadata_jobs as mj
from scholarframe.sources.tables import materialize, read_metadata


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical_plan(mj.publications_by_year(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["pub_date", "title"]


def test_recent_filter_runs_before_the_distinct(spark, sf001):
    lines = physical_plan(mj.recent_view(spark, sf001)).splitlines()

    def first(pattern: str) -> int:
        return next(i for i, line in enumerate(lines) if re.search(pattern, line))

    # Operators are printed from the top of the plan down to the scan.
    last_aggregate = max(i for i, line in enumerate(lines) if "HashAggregate" in line)
    assert last_aggregate < first(r"^\W*Filter ") < first(r"FileScan")


def test_year_partitions_are_pruned(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/by_year"
    stored = materialize(clean_metadata(read_metadata(spark, sf001)), path, partition_by=["year"])
    plan = physical_plan(stored.where("year = 2015"))
    assert re.search(r"PartitionFilters: \[[^\]]*year", plan)


def test_copy_numbers_need_no_window(spark, sf001):
    plan = physical_plan(kj.keyword_copy_numbers(spark, sf001))
    assert "Window" not in plan
    assert "Generate" in plan
