"""Group texts whose feature sets are similar, given table keys that similar texts share.

Equal sets are one from the start. Texts that share a key form coarse clusters; inside a
cluster, similarity is confirmed on the full sets. Each confirmed link joins two groups, and a
text is compared with a whole cluster at once, so a cluster of near copies takes a few
comparisons with all instead of all pairs. Clusters beyond a bounded size are cut into blocks,
and every pair of blocks is compared by a task of its own.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarframe.operators.components import connected
from scholarframe.llm.rows import map_rows
from scholarframe.session import stage

# Set members in one block of a cluster (some hundred MB in a worker at most).
BLOCK_MEMBERS = 2_000_000

U64 = np.uint64
BASE, MIX = U64(0x9E3779B97F4A7C15), U64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> U64(32))) * MIX
    x = (x ^ (x >> U64(29))) * BASE
    return x ^ (x >> U64(32))


class Powers:
    """Powers of an odd number modulo 2**64 and their inverses, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            n = max(n, 2 * len(self.up))
            step, back = BASE, U64(pow(int(BASE), -1, 1 << 64))
            self.up = np.cumprod(np.concatenate((np.ones(1, U64), np.full(n - 1, step))), dtype=U64)
            self.down = np.cumprod(np.concatenate((np.ones(1, U64), np.full(n - 1, back))), dtype=U64)
        return self.up, self.down


POWERS = Powers()


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all beginnings of a sequence of symbols."""
    up, _ = POWERS.reach(len(symbols) + 1)
    return np.concatenate((np.zeros(1, U64), np.cumsum(mixed(symbols.astype(U64) + U64(1)) * up[: len(symbols)], dtype=U64)))


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges, equal for equal content wherever it stands."""
    _, down = POWERS.reach(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * down[starts])


def digest(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after another."""
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each set; sets are linked when 100 * shared >= percent * union.

    One set after another looks for others through an index of their members. A linked set lacks
    few of its members, so one of its rarest, one more than may be lacking, is in every linked set.
    Only sets found so are compared in full. Sets of the largest group need no turn of their own:
    all others take one.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    # Where the owners of each member stand, and how many it has.
    new = np.flatnonzero(np.concatenate(([True], np.diff(members[order]) != 0)))
    count = np.diff(np.append(new, len(members)))
    low, often = np.empty_like(order), np.empty_like(order)
    low[order], often[order] = np.repeat(new, count), np.repeat(count, count)

    group, group_size, largest = np.arange(len(sets)), np.ones(len(sets), int), -1
    done = np.zeros(len(sets), bool)
    middle = int(np.argsort(sizes)[len(sets) // 2])
    waiting = [middle, *(n for n in range(len(sets)) if n != middle)]
    while waiting:
        passed = []
        for turn in waiting:
            if group[turn] == largest:
                passed.append(turn)
                continue
            done[turn] = True
            if done.all():  # all others have been compared with it
                break
            own, first = sets[turn], starts[turn]
            lacking = len(own) - -(-percent * len(own) // 100)
            rare = first + np.argpartition(often[first : first + len(own)], lacking)[: lacking + 1]
            near = owner[spread(low[rare], often[rare])]
            near = np.unique(near[~done[near] & (group[near] != group[turn])])
            if not len(near):
                continue
            theirs = members[spread(starts[near], sizes[near])]
            same = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            shared = np.add.reduceat(same, np.cumsum(sizes[near]) - sizes[near], dtype=int)
            near = near[100 * shared >= percent * (sizes[near] + len(own) - shared)]
            if len(near):
                met = np.unique(np.append(group[near], group[turn]))
                joined = np.isin(group, met)
                group[joined] = met[0]
                group_size[met] = 0
                group_size[met[0]] = joined.sum()
                largest = int(group_size.argmax())
        waiting = [turn for turn in passed if group[turn] != largest]
    return group


def candidate_clusters(keyed: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all ids that share a key with another one; ``keyed`` has ``id`` and ``key``."""
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return connected(keyed.join(shared.select("key", "first"), "key").where("id > first").select("id", "first"))


def confirmed_groups(
    clusters: DataFrame, texts: DataFrame, features: Callable[[str], np.ndarray], percent: int
) -> DataFrame:
    """``node`` and ``component`` of all texts, given coarse clusters, that are really linked.

    ``clusters`` has ``node``, ``component`` and ``n``, the members of the node's set; ``texts``
    has ``id`` and ``text``, and ``features`` gives the sorted set of a text.
    """
    # Every cluster as one block, or as pairs of blocks if it is large.
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = clusters.join(blocks, "component").select("node", "component", own.alias("own"), other.alias("other"))
    placed = placed.select("node", "component", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
    work = placed.join(texts.select(F.col("id").alias("node"), "text"), "node")
    work = work.repartition("component", "p", "q").sortWithinPartitions("component", "p", "q")

    def confirm(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, part in itertools.groupby(rows, key=lambda row: row[:3]):
            ids, sets = zip(*((node, features(text)) for *_, node, text in part), strict=True)
            groups = linked_groups(list(sets), percent)
            heads: dict[int, int] = {}
            for node, group in zip(ids, groups.tolist(), strict=True):
                yield node, heads.setdefault(group, node)

    return connected(map_rows(work.select("component", "p", "q", "node", "text"), confirm, "a long, b long", 4096))


def similar_groups(
    fingerprints: DataFrame, keys: Column, texts: DataFrame, features: Callable[[str], np.ndarray], percent: int
) -> DataFrame:
    """``id`` and ``component``: the smallest id among all texts linked with it, directly or not.

    ``fingerprints`` holds ``id``, ``n`` (members of the set), ``digest`` (equal for equal sets)
    and whatever ``keys``, an array of longs, is made from. ``texts`` holds ``id`` and ``text``,
    and ``features`` gives the sorted set of a text. Empty sets are linked with nothing.
    """
    first = fingerprints.where("n > 0").groupBy("n", "digest")
    parts = [c for c in fingerprints.columns if c not in ("id", "n", "digest")]
    distinct = stage(first.agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in parts)), "distinct-sets")
    clusters = candidate_clusters(distinct.select("id", F.explode(keys).alias("key")))
    sized = clusters.join(distinct.select(F.col("id").alias("node"), "n"), "node")
    confirmed = confirmed_groups(sized, texts, features, percent).select(F.col("node").alias("first_id"), "component")
    members = fingerprints.where("n > 0").select("id", "n", "digest")
    same = members.join(distinct.select("n", "digest", F.col("id").alias("first_id")), ["n", "digest"])
    return same.join(confirmed, "first_id", "left").select("id", F.coalesce("component", "first_id").alias("component"))
