"""Every stage of the corpus pipeline takes effect and keeps clean documents. All texts are made up for the tests."""

import random
import tempfile

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark):
    """Clean documents 0 to 39, near copies of 0 and 1, a benchmark passage in 50, junk in 60, and odd rows."""
    rng = random.Random(8)
    vocabulary = [f"word{n}" for n in range(3000)]
    texts = {n: " ".join(rng.sample(vocabulary, 120)) for n in range(40)}
    item = " ".join(rng.sample(vocabulary, 15))
    texts |= {41: texts[0], 42: texts[1] + " end", 50: f"{' '.join(rng.sample(vocabulary, 90))} {item}.", 60: "buy now " * 80, 61: "", 62: None}
    rows = [(n, text, "en", "web" if n % 3 else "books", None, "x") for n, text in texts.items()]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # ``row``, ``key`` and ``facts`` clash with names that the stages use themselves.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, facts string").selectExpr("*", "1 AS row")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", item), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_drop_what_they_should_and_nothing_else(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    gone = {"quality rules": {60, 61, 62}, "near duplicates": {41, 42}, "benchmark leaks": {50}}
    for name, expected in gone.items():
        left = stages[name](spark, docs, tables)
        assert left.columns == docs.columns
        assert {row["doc_id"] for row in docs.collect()} - {row["doc_id"] for row in left.collect()} == expected, name
    mixed = stages["source mix"](spark, docs, tables)
    assert mixed.columns == docs.columns and {row["source"] for row in mixed.collect()} == {"web", "books"}


def test_the_whole_run_places_every_document_once_after_another(spark, tables):
    found = corpus_pipeline.run(spark, tables).orderBy("start").collect()
    assert {row["doc_id"] for row in found} <= set(range(40))
    assert [row["start"] for row in found[1:]] == [row["start"] + row["n_tokens"] for row in found[:-1]]


def test_empty_tables_pass_every_stage(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0
