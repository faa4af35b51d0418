"""Jobs of ``(spark, tables_dir)`` that apply the text operators to the ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarframe.llm import (
    decontamination,
    license_scan,
    line_dedup,
    near_dedup,
    ngram_join,
    passage_dedup,
    quality_rules,
    ranked_search,
    source_mix,
    suffix_dedup,
    token_counts,
    token_files,
)
from scholarframe.session import fresh_path, stage
from scholarframe.sources.tables import read_table

CONTEXT_TOKENS = 2048
END_OF_TEXT = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (the environment's TOKENIZER_DIR by default)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the model's context."""
    docs = read_table(spark, tables_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the words hit and the items."""
    docs = read_table(spark, tables_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return leaks.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list, from those files, where each document lies."""
    path = fresh_path(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan.find_licenses(read_table(spark, tables_dir, "documents"))
    base, notices = F.col("phrases"), F.col("notices")

    def labels(*parts: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*parts))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"),
        labels(base["label"]).alias("base_labels"),
        labels(base["label"], notices["label"]).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["score"]), F.lit(0.0))).alias("score"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text facts of every document and whether the quality rules keep it; strata are languages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    facts = stage(quality_rules.with_text_facts(docs).drop("text"), "text-facts")
    good = quality_rules.labelled_good(facts, read_table(spark, tables_dir, "labels"))
    judged = quality_rules.judge(facts, quality_rules.fit_cutoffs(good, "lang"), "lang")
    return judged.select(
        "doc_id",
        *(F.col("facts")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
        "failed_rules",
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", source_mix.word_count("text").alias("size"))
    weight = quality_weight(spark, tables_dir)
    keyed = docs.join(weight, "doc_id", "left").withColumn(
        "key", source_mix.sampling_key("doc_id", F.coalesce("weight", F.lit(1.0)), seed=1)
    )
    keyed = stage(keyed.drop("weight"), "mix-keys")
    plan = source_mix.sampling_plan(keyed, source_mix.source_targets(keyed))
    return source_mix.with_times(keyed, plan, F.col("key")).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times"
    )


def quality_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling weights from the labels: good documents are drawn before bad ones."""
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.avg("quality").alias("q"))
    return labels.select("doc_id", (F.coalesce("q", F.lit(0.5)) + 0.5).alias("weight"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the first of each is kept."""
    found = near_dedup.similar_documents(read_table(spark, tables_dir, "documents"), words=2)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the numbers of its lines that are near copies of an earlier line."""
    docs = read_table(spark, tables_dir, "documents")
    copies = line_dedup.similar_lines(docs).groupBy("doc").agg(F.sort_array(F.collect_list("line_no")).alias("dropped_lines"))
    joined = docs.select("doc_id").join(copies, F.col("doc_id") == F.col("doc"), "left")
    dropped = F.coalesce("dropped_lines", F.array().cast("array<long>"))
    return joined.select("doc_id", F.size(dropped).cast("long").alias("n_dropped"), dropped.alias("dropped_lines"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur again."""
    left = suffix_dedup.without_repeats(read_table(spark, tables_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share, exactly or nearly, each with an earlier document that holds it."""
    found = passage_dedup.shared_passages(read_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"doc": "doc_id", "other": "other_id"})


def similar_ngram_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their runs of four words, with no link missed."""
    found = ngram_join.similar_ngram_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = ranked_search.ranked_search(docs, items, k=20)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
