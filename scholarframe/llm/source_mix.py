"""Mix sources to target weights by weighted sampling, in DataFrame functions only.

Every source gets a target share of all words. Whole epochs of a source come first; what is
left of its target is filled by Efraimidis-Spirakis sampling: each document draws an
exponential key divided by its quality weight, and documents are taken in key order until the
budget is reached. Keys come from the document id, so a rerun draws the same documents.

The budget point of a source is found without sorting it in one task: documents are counted in
key buckets, running sums over the buckets show where the budget falls, and only that bucket
is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarframe.session import stage

BLANKS = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
KEY_BUCKETS = 1 << 14
# Plans of up to this many sources (some MB) are broadcast; with more, each source is dealt over SALTS tasks.
BROADCAST_SOURCES = 50_000
SALTS = 64


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(BLANKS)), F.lit(0)).cast("long")


def sampling_key(id_col: str, weight: Column, seed: int) -> Column:
    """An exponential variable over the weight, drawn from the id by hashing."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11).cast("double")
    return -F.log((bits + 0.5) / float(1 << 53)) / weight


def key_bucket(key: Column) -> Column:
    """Keys in ascending buckets of about equal size."""
    return F.floor((F.lit(1.0) - F.exp(-key)) * KEY_BUCKETS).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source, given rows of ``source`` and ``size``.

    Sources in code point order, a missing one last, weigh ``weights`` in turn and share all
    words by weight. No target exceeds ``max_epochs`` times its source's size: with sources in
    order of size over weight, those at the limit come first, and the others share the rest.
    """
    # One row for each source from here on, so ordering them all is a small job.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double")
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_first())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (
        sources.withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def sampling_plan(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """How each source is taken: its targets, whole ``epochs`` and the last key of one more.

    ``keyed`` holds ``source``, ``size``, ``key``. The running size in key order comes closest to
    what the epochs leave open at ``last_key`` in ``last_bucket``; documents up to there are taken
    once more.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = targets.withColumn("epochs", epochs)
    plan = plan.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    sums = keyed.groupBy("source", key_bucket(F.col("key")).alias("bucket")).agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    sums = sums.withColumn("before", running - F.col("size")).withColumnRenamed("source", "s")
    # The bucket in which the budget is reached.
    reached = plan.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") > 0)).where(
        (F.col("before") <= F.col("budget")) & (F.col("before") + F.col("size") > F.col("budget"))
    )
    reached = reached.select("s", F.col("bucket").alias("b"), "before", "budget")
    inside = keyed.join(reached, F.col("source").eqNullSafe(F.col("s")) & (key_bucket(F.col("key")) == F.col("b")))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    gap = F.abs(taken - F.col("budget"))
    closest = inside.withColumn("gap", gap).groupBy("s").agg(
        F.min_by("key", F.struct("gap", "key")).alias("key"), F.min("gap").alias("gap"),
        F.first(F.col("budget") - F.col("before")).alias("open"), F.first("b").alias("b"),
    )
    # Where leaving out the whole bucket comes closer, no key of it is taken.
    last_key = F.when(F.col("open") <= F.col("gap"), F.lit(-1.0)).otherwise(F.col("key"))
    last = closest.select("s", F.col("b").alias("last_bucket"), last_key.alias("last_key"))
    return plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "budget")


def times_taken(key: Column) -> Column:
    """How often a document with this key is taken, given the plan of its source beside it."""
    last = F.col("last_bucket")
    once_more = (key_bucket(key) < last) | ((key_bucket(key) == last) & (key <= F.col("last_key")))
    return F.col("epochs") + F.coalesce(once_more.cast("int"), F.lit(0))


def with_times(docs: DataFrame, plan: DataFrame, key: Column, source_col: str = "source") -> DataFrame:
    """Add ``times``, how often the mix takes each document, and its source's size and target.

    Missing texts and texts without words have size 0 and follow their key like any other.
    """
    plan = stage(
        plan.select(F.col("source").alias("__source"), "source_size", "target", "epochs", "last_bucket", "last_key"), "mix-plan"
    )
    same = F.col(source_col).eqNullSafe(F.col("__source"))
    if plan.count() <= BROADCAST_SOURCES:
        joined = docs.join(F.broadcast(plan), same, "left")
    else:
        plan = plan.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = docs.join(plan, same & (F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int") == F.col("__part")), "left").drop("__part")
    return joined.withColumn("times", times_taken(key)).drop("__source", "epochs", "last_bucket", "last_key")
