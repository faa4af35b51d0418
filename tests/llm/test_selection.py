"""Quality rules and source mixing against plain Python readings of their rules."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scholarframe.llm import quality_rules as q
from scholarframe.llm import source_mix as m

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_facts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
    }


def test_text_facts(make_docs, odd_texts):
    texts = [*odd_texts, "a a a a", "a b c a b c", "a a a"]
    rows = {r.doc_id: r.facts for r in q.with_text_facts(make_docs(texts)).collect()}
    for n, text in enumerate(texts):
        assert {k: rows[n][k] for k in plain_facts(text)} == plain_facts(text)


@pytest.mark.parametrize(("k", "n", "p"), [(0, 10, 0.1), (3, 40, 0.05), (20, 1000, 0.02), (180, 10_000, 0.02)])
def test_binomial_tail(spark, k, n, p):
    want = sum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log(1 - p)) for j in range(k + 1))
    got = spark.range(1).select(q.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert got == pytest.approx(want, rel=1e-9)


def test_cutoffs_keep_good_documents_and_reject_bad_ones(spark):
    good, bad = "plain words stand here in a row " * 10, "pl#ain wo$$rds st%%and he&&re " * 20
    # Stratum "few" has too few labels to certify a cutoff.
    rows = [(n, f"{good}{n} " + " ".join(f"w{n}x{j}" for j in range(90)), "many" if n < 5000 else "few", 1) for n in range(5010)]
    rows += [(9000 + n, bad + " ".join(f"w{n}#{j}" for j in range(400)), lang, 0) for n, lang in enumerate(["many", "few", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    facts = q.with_text_facts(docs.drop("quality")).cache()
    cutoffs = q.fit_cutoffs(q.labelled_good(facts, docs.select("doc_id", "quality")), "lang")
    kept = {r.doc_id: r.kept for r in q.judge(facts, cutoffs, "lang").collect()}
    assert all(kept[n] for n in range(5010))
    assert (kept[9000], kept[9001], kept[9002]) == (False, True, True)


def test_few_hundred_labels_certify_cutoffs(spark):
    def facts(symbols):
        counts = {"n_words": 100, "word_chars": 500, "n_symbols": symbols, "n_lines": 9, "n_dup_lines": 0, "n_repeat_words": 0, "n_capitals": 9}
        return {**counts, "n_exclamations": 0}

    schema = f"doc_id long, lang string, facts struct<{', '.join(f'{name}: long' for name in facts(0))}>"
    # In "noisy" one good document in ten has many symbols: all rules together may not reject so many.
    good = [(n, lang, facts(70 if lang == "noisy" and n % 10 == 0 else 0)) for lang in ("rare", "noisy", None) for n in range(250)]
    cutoffs = q.fit_cutoffs(spark.createDataFrame(good, schema), "lang")
    bad = spark.createDataFrame([(n, lang, facts(25)) for n, lang in enumerate(["rare", "noisy", None, "unlabelled"])], schema)
    assert {r.doc_id: r.kept for r in q.judge(bad, cutoffs, "lang").collect()} == {0: False, 1: True, 2: False, 3: True}
    assert {r.stratum: r.cutoffs["symbols_per_word"] for r in cutoffs.collect()} == {"rare": 0.05, "noisy": 0.8, None: 0.05}


def test_no_labels_rejects_nothing_beyond_the_base_rule(spark, make_docs):
    facts = q.with_text_facts(make_docs(["one", None, " ".join(f"w{n}" for n in range(60))]))
    none = q.labelled_good(facts, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.doc_id: r.kept for r in q.judge(facts, q.fit_cutoffs(none, "lang"), "lang").collect()} == {0: False, 1: False, 2: True}


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: n % 3 + 1 for n, s in enumerate(order)}
    total, fixed = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(3 * sizes[s] for s in fixed)
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        if not (over := {s for s in free if share[s] > 3 * sizes[s]}):
            return {**share, **{s: 3 * sizes[s] for s in fixed}}
        fixed |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 10, "c": 1, None: 5000}, {"b": 7, "é": 0, "a": 3}, {"x": 0}, {"a": 5}])
def test_source_targets(spark, sizes):
    rows = [(s, n) for s, total in sizes.items() for n in (total // 2, total - total // 2)]
    got = {r.source: r.target for r in m.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_sources_meet_their_targets(spark):
    rows = [(n, "hot" if n % 3 else f"s{n % 7}" if n % 2 else None, n % 50) for n in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("key", m.sampling_key("doc_id", F.lit(1.0), 1))
    plan = m.sampling_plan(docs, m.source_targets(docs))
    taken = m.with_times(docs, plan, F.col("key")).collect()
    assert len(taken) == len(rows) and all(0 <= r.times <= 3 for r in taken)
    words, target = defaultdict(int), {}
    for r in taken:
        words[r.source] += r.times * r["size"]
        target[r.source] = r.target
    assert all(abs(words[s] - target[s]) <= 50 for s in target)
    assert sorted(map(tuple, taken), key=str) == sorted(map(tuple, m.with_times(docs.repartition(5), plan, F.col("key")).collect()), key=str)


def test_heavier_documents_are_taken_first(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'s' AS source", "1L AS size", "IF(id % 2 = 0, 4.0D, 1.0D) AS w")
    docs = docs.withColumn("key", m.sampling_key("doc_id", F.col("w"), 1)).union(spark.sql("SELECT -1L, 't', 10000L, 1D, 1D"))
    rows = m.with_times(docs, m.sampling_plan(docs, m.source_targets(docs)), F.col("key")).where("source = 's' AND times > 0").groupBy("w").count().collect()
    count = {r.w: r["count"] for r in rows}
    assert count[4.0] > 1.5 * count[1.0]
