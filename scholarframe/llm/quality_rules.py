"""Quality rules whose thresholds come with a guarantee, in DataFrame functions only.

Each rule rejects a document when a value of its text (say, symbols for each word) exceeds a
cutoff. The cutoffs are fitted on labelled documents: in every stratum they are tightened step
by step, in an order fixed in advance, for as long as an exact binomial test shows that all
rules together reject good documents no more often than allowed. As the first failure ends
the tests, only the strata share the error level, and with high confidence all chosen cutoffs
keep the promise at once. A stratum with too few labels (about 230 for five strata) rejects nothing.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that part words, and characters that rarely stand in prose.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Cutoffs that each rule may take. They are fixed in advance, so testing them is fair.
CUTOFFS = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.4, 0.8],
    "shouting": [0.3, 0.4, 0.5, 0.6, 0.7],
    "exclamations_per_word": [0.05, 0.1, 0.2, 0.4, 0.8],
    "repeated_words": [0.1, 0.2, 0.3, 0.4],
    "repeated_lines": [0.3, 0.4, 0.5, 0.6, 0.7],
    "word_length": [9.0, 10.0, 12.0, 15.0],
}
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05


def share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def with_text_facts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``facts``, a struct of counts over the whole text; a missing text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one), ``n_repeat_words`` (words inside three-word
    windows that the text holds twice or more), ``n_capitals`` and ``n_exclamations``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, lines, windows = F.col("__words"), F.col("__lines"), F.col("__windows")
    n_words = F.size(words)
    split = docs.withColumn("__words", F.filter(F.split(text, BLANKS), lambda w: w != "")).withColumn(
        "__lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )

    def window(word: Column, n: Column) -> Column:
        return F.concat_ws(" ", word, F.get(words, n + 1), F.get(words, n + 2))

    # Equal windows stand side by side once sorted; each keeps the number of its first word.
    pairs = F.transform(F.slice(words, F.lit(1), n_words - 2), lambda w, n: F.struct(window(w, n).alias("w"), n.alias("n")))
    split = split.withColumn("__windows", F.when(n_words > 3, F.sort_array(pairs)))
    again = F.filter(
        windows,
        lambda x, n: (x["w"] == F.get(windows, n + 1)["w"]) | ((n > 0) & (x["w"] == F.get(windows, F.greatest(n - 1, F.lit(0)))["w"])),
    )
    covered = F.flatten(F.transform(again, lambda x: F.array(x["n"], x["n"] + 1, x["n"] + 2)))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    # As a generated column the facts are computed once for each row, however often they are used.
    return split.select(
        *docs.columns,
        F.explode(F.array(F.struct(
            n_words.cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
            count(r"\p{Lu}").alias("n_capitals"),
            count("!").alias("n_exclamations"),
        ))).alias("facts"),
    )


def rule_values(facts: Column) -> dict[str, Column]:
    """The value that each rule compares with its cutoff."""
    return {
        "symbols_per_word": share(facts["n_symbols"], facts["n_words"]),
        "shouting": share(facts["n_capitals"], facts["word_chars"]),
        "exclamations_per_word": share(facts["n_exclamations"], facts["n_words"]),
        "repeated_words": share(facts["n_repeat_words"], facts["n_words"]),
        "repeated_lines": share(facts["n_dup_lines"], facts["n_lines"]),
        "word_length": share(facts["word_chars"], facts["n_words"]),
    }


def fails_base(facts: Column) -> Column:
    """The base rule: fewer than 50 words, or more than half the words repeated."""
    return (facts["n_words"] < 50) | (100 * facts["n_repeat_words"] > 50 * facts["n_words"])


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with n trials and probability p, summed exactly from its terms."""
    log_odds = F.log(F.lit(p / (1 - p)))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((n - j + 1) / j) + log_odds
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    first = n * F.log(F.lit(1 - p))
    start = F.struct(first.cast("double").alias("term"), F.exp(first).cast("double").alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add, lambda state: state["total"])


def fit_cutoffs(
    good: DataFrame,
    stratum: str,
    cutoffs: dict[str, list[float]] = CUTOFFS,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """Certified cutoffs of each stratum: ``stratum`` and ``cutoffs``, a map from rule to cutoff.

    ``good`` holds labelled good documents with their ``facts``; those that the base rule rejects
    anyway do not count, as no cutoff decides on them. Every step tightens one rule;
    first all rules take their loosest cutoff, one after another, then the next one. A step is
    tested by the documents that fall to any rule so far, so their number never sinks and the
    steps that pass are those before the first failure.
    """
    good = good.where(~fails_base(F.col("facts")))
    values = rule_values(F.col("facts"))
    rounds = itertools.zip_longest(*([(rule, c) for c in sorted(steps, reverse=True)] for rule, steps in cutoffs.items()))
    order = [step for group in rounds for step in group if step]
    falls = F.least(*(F.when(values[rule] > cutoff, n) for n, (rule, cutoff) in enumerate(order)), F.lit(len(order)))
    tests = F.array(*(F.struct(F.lit(n).alias("step"), F.count_if(F.col("falls") <= n).alias("k")) for n in range(len(order))))
    counts = good.select(F.col(stratum).alias("stratum"), falls.alias("falls")).groupBy("stratum")
    counts = counts.agg(F.count("*").alias("n"), tests.alias("tests"))
    level = error_level / max(1, good.select(stratum).distinct().count())
    # Beyond the expected number no test can pass, so its terms need not be summed.
    likely = counts.select("stratum", "n", F.inline("tests")).where(F.col("k") <= F.col("n") * max_false_rejection)
    passed = likely.where(binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= level)
    taken = [F.create_map(*(F.lit(x) for pair in dict(order[: n + 1]).items() for x in pair)) for n in range(len(order))]
    return passed.groupBy("stratum").agg(F.max("step").alias("step")).select("stratum", F.get(F.array(*taken), "step").alias("cutoffs"))


def judge(docs: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to documents with their ``facts``."""
    facts, limits = F.col("facts"), F.col("__cutoffs")
    joined = docs.join(
        cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs")),
        F.col(stratum).eqNullSafe(F.col("__stratum")),
        "left",
    )
    failed = F.array_compact(
        F.array(*(F.when(value > F.try_element_at(limits, F.lit(rule)), F.lit(rule)) for rule, value in rule_values(facts).items()))
    )
    return (
        joined.withColumn("base_failed", fails_base(facts))
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("__stratum", "__cutoffs")
    )


def labelled_good(facts: DataFrame, labels: DataFrame, id_col: str = "doc_id", quality_col: str = "quality") -> DataFrame:
    """The documents with facts that are labelled good. Where labels contradict, none counts."""
    good = labels.groupBy(F.col(id_col).alias("__id")).agg(F.min(quality_col).alias("q")).where("q = 1")
    return facts.join(good, F.col(id_col) == F.col("__id"), "left_semi")
