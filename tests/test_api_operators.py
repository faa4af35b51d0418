"""The general-purpose operators: year and shape columns, pattern filters, reshaping, previews."""

from __future__ import annotations

from scholarframe.operators.cleaning import (
    distinct_rows,
    match_patterns,
    with_author_count,
    with_date_format,
    with_year,
)
from scholarframe.operators.reshape import preview, to_long, union_slices


def test_year_shape_and_author_columns(spark):
    df = spark.createDataFrame([(" 2019-3-7", "A;B"), ("2020", None)], "pub_date string, author string")
    rows = {r["pub_date"]: r for r in with_author_count(with_date_format(with_year(df), rules="catch_all")).collect()}
    assert (rows[" 2019-3-7"]["year"], rows[" 2019-3-7"]["format"], rows[" 2019-3-7"]["author_count"]) == (None, "YYYY-X", 2)
    assert (rows["2020"]["year"], rows["2020"]["format"], rows["2020"]["author_count"]) == (2020, "YYYY", 1)
    corrected = {r["pub_date"]: r["year"] for r in with_year(df, corrected=True).collect()}
    assert corrected[" 2019-3-7"] == 2019


def test_like_patterns(spark):
    df = spark.createDataFrame([("Tide Letters",), ("tide review",), ("Widget",), (None,)], "journal string")
    upper = {r["journal"] for r in match_patterns(df, "journal", ["%TIDE%"], upper=True).collect()}
    assert upper == {"Tide Letters", "tide review"}
    exact = {r["journal"] for r in match_patterns(df, "journal", ["Wid%", "%Letters"]).collect()}
    assert exact == {"Widget", "Tide Letters"}


def test_union_long_distinct_and_preview(spark):
    a = spark.createDataFrame([("k", 1, 2)], "dkey string, x int, y int")
    b = spark.createDataFrame([(3, 4, "k")], "x int, y int, dkey string")
    both = union_slices([a, b, a])
    assert both.columns == ["dkey", "x", "y"] and both.count() == 3
    assert distinct_rows(both, ["dkey", "x", "y"]).count() == 2
    long = {(r["dkey"], r["column_name"], r["value"]) for r in to_long(both, ["dkey"], ["x", "y"]).collect()}
    assert long == {("k", "x", 1), ("k", "y", 2), ("k", "x", 3), ("k", "y", 4)}
    assert [r["x"] for r in preview(both, 2, order_by=["x"]).collect()] == [1, 1]
    assert preview(both, 2).count() == 2


def test_lookup_prunes_with_few_keys_and_joins_with_many(spark, scratch_dir):
    from scholarframe.sources.tables import lookup, write_keyed

    rows = [(f"k{i % 50:03d}", i) for i in range(2000)] + [(None, -1)]
    df = spark.createDataFrame(rows, "dkey string, n int")
    path = f"{scratch_dir}/keyed"
    write_keyed(df.repartition(4), path, "dkey", rows_per_file=100)
    keys = spark.createDataFrame([("k007",), ("k049",), (None,), ("absent",)], "dkey string")
    few = lookup(spark, path, keys)
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(dkey" in plan or "PushedFilters: [IsNotNull(dkey), In(dkey" in plan
    assert sorted(r["n"] % 50 for r in few.collect()) == [7] * 40 + [49] * 40
    many = lookup(spark, path, keys, max_in_list=2)
    assert "LeftSemi" in many._jdf.queryExecution().executedPlan().toString()
    assert many.count() == 80
    assert lookup(spark, path, ["k001"]).count() == 40
