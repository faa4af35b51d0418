"""From raw documents to token files: five stages, each written as Parquet and read by the next.

``run(spark, tables_dir)`` applies them to the ``documents`` table. A stage is a function of
``(spark, docs, tables_dir)``; all but the last return the columns of ``docs``. An empty table
passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarframe.llm import corpus_jobs, decontamination, near_dedup, quality_rules, source_mix, token_files
from scholarframe.session import fresh_path, stage, temporary_tables
from scholarframe.sources.tables import read_table


def renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with neutral column names, so that no column clashes with a stage's own, and those names."""
    names = {column: f"c{n}" for n, column in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; strata are languages.

    The facts are written once, so that no join carries the words they are counted from.
    """
    plain, name = renamed(docs)
    facts = stage(quality_rules.with_text_facts(plain, name["text"]), "text-facts")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias(name["doc_id"]), "quality")
    values = facts.select(name["doc_id"], name["lang"], "facts")
    good = stage(quality_rules.labelled_good(values, labels, name["doc_id"]), "good")
    cutoffs = stage(quality_rules.fit_cutoffs(good, name["lang"]), "cutoffs")
    kept = quality_rules.judge(facts, cutoffs, name["lang"]).where("kept")
    return kept.select(*name.values()).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows have numbers of their own, written once, as an id may be missing or stand in several rows.
    """
    plain, name = renamed(docs)
    rows = stage(plain.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_dedup.similar_documents(rows, id_col="row", text_col=name["text"]).select(F.col("id").alias("row"), "component")
    order = Window.partitionBy("component").orderBy(F.col(name["doc_id"]).asc_nulls_last(), "row")
    placed = groups.join(rows.select("row", name["doc_id"]), "row").withColumn("place", F.row_number().over(order))
    return rows.join(placed.where("place > 1"), "row", "left_anti").select(*plain.columns).toDF(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    plain, name = renamed(docs)
    leaks = decontamination.find_leaks(
        plain, read_table(spark, tables_dir, "benchmark"), name["doc_id"], name["text"], keep=tuple(plain.columns)
    )
    return leaks.where(F.size("spans") == 0).select(*plain.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that every source meets its share of all words."""
    plain, name = renamed(docs)
    weights = corpus_jobs.quality_weight(spark, tables_dir).withColumnRenamed("doc_id", "__id")
    key = source_mix.sampling_key(name["doc_id"], F.coalesce("weight", F.lit(1.0)), seed=1)

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.join(weights, F.col(name["doc_id"]) == F.col("__id"), "left").withColumn("key", key)

    # The texts are counted before the join, which then carries no text.
    sizes = plain.select(name["doc_id"], F.col(name["source"]).alias("source"), source_mix.word_count(name["text"]).alias("size"))
    sizes = stage(keyed(sizes).select("source", "size", "key"), "mix-keys")
    plan = source_mix.sampling_plan(sizes, source_mix.source_targets(sizes))
    taken = source_mix.with_times(keyed(plain), plan, F.col("key"), name["source"])
    copies = taken.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return copies.select(*plain.columns).toDF(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files and return where each lies in them."""
    path = fresh_path(spark, "token-files")
    token_files.write_tokens(docs, path, corpus_jobs.tokenizer_file("byte_bpe_50k.json"), corpus_jobs.END_OF_TEXT)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the result of the last one.

    What a stage writes on its way is removed once its result is complete.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        with temporary_tables():
            docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"), keep=True)
    return docs
