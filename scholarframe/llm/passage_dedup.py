"""Find fuzzy passages that documents share, by chaining common seeds.

Seeds are runs of words, sampled so that equal passages keep equal seeds. Each occurrence of a
seed leads to an earlier document in which the words around it are alike too; where none surely
holds a passage, to all that may. The seeds that two documents share are chained in order: a
Fenwick tree gives the best chain before each seed, less a cost for the words skipped. Chains are
then aligned word by word, which also finds the ends of the passage, and cut where they join two
passages over different text.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarframe.llm.near_dedup import word_hashes
from scholarframe.llm.rows import map_rows
from scholarframe.llm.similar_sets import U64, digest, prefix_hashes, range_hashes, spread
from scholarframe.session import shuffle_files_freed, stage, temporary_tables

SEED_WORDS = 5
# Of every window of this many seeds the one with the lowest hash is kept.
SEED_WINDOW = 4
# Cost of each word skipped in either document; a seed earns its words.
GAP_COST = 0.1
MIN_WORDS = 40
MIN_SHARE = 0.8
# Gaps up to this many words are aligned in full; longer ones count as different.
ALIGNED_GAP = 256
# Seeds are sent to tasks in so many buckets, and so many are held before they are sent.
BUCKETS = 1024
HELD_SEEDS = 1 << 20
SEED_BITS = U64((1 << 32) * BUCKETS - 1)
# The words around common seeds take several times the room of the texts. So the seeds are compared
# in up to so many portions, one after another, each of about so many occurrences at least.
PORTIONS = 4
PORTION_SEEDS = 400_000
# Up to this many occurrences of a seed are all compared with each other.
FEW = 32


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the sampled seeds of a document."""
    n = len(words) - SEED_WORDS + 1
    at = np.arange(n)
    hashes = range_hashes(prefix_hashes(words), at, at + SEED_WORDS)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(SEED_WINDOW, n))
    chosen = np.unique(at[: len(windows)] + windows.argmin(axis=1))
    found = hashes[chosen] & SEED_BITS
    # Where one word is repeated on and on, the first and the last seed do.
    inner = np.zeros(len(found), bool)
    inner[1:-1] = (found[1:-1] == found[:-2]) & (found[1:-1] == found[2:])
    return chosen[~inner], found[~inner]


class Fenwick:
    """Maximum over the entries before a position."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)

    def put(self, position: int, value: tuple[float, int]) -> None:
        position += 1
        while position < len(self.best):
            self.best[position] = max(self.best[position], value)
            position += position & -position

    def before(self, position: int) -> tuple[float, int]:
        best = (float("-inf"), -1)
        while position:
            best = max(best, self.best[position])
            position -= position & -position
        return best


def chains(pairs: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Disjoint chains of seeds that rise in both documents, the best ones first."""
    if len(pairs) == 1:
        yield pairs
        return
    pairs = sorted(set(pairs), key=lambda p: (p[0], -p[1]))  # equal starts cannot follow each other
    rank = {y: n for n, y in enumerate(sorted({y for _, y in pairs}))}
    tree, score, link = Fenwick(len(rank)), [], []
    for n, (x, y) in enumerate(pairs):
        best, before = tree.before(rank[y])
        best -= GAP_COST * (x + y)
        score.append(SEED_WORDS + max(best, 0.0))
        link.append(before if best > 0 else -1)
        tree.put(rank[y], (score[n] + GAP_COST * (x + y), n))
    used = [False] * len(pairs)
    for n in sorted(range(len(pairs)), key=lambda n: -score[n]):
        chain = []
        while n >= 0 and not used[n]:
            used[n] = True
            chain.append(pairs[n])
            n = link[n]
        if chain:
            yield chain[::-1]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two short stretches share in order."""
    if len(a) == len(b) and (same := int(np.count_nonzero(a == b))) * 2 >= len(a):
        return same
    if max(len(a), len(b)) > ALIGNED_GAP:
        return 0
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def between_seeds(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Words that both documents share in order from each seed of a chain to the next, and those they do not."""
    if len(chain) < 16:
        gaps = list(itertools.pairwise(chain))
        equal = np.array([common_words(a[p:r], b[q:s]) for (p, q), (r, s) in gaps], np.int64)
        return equal, np.array([max(r - p, s - q) for (p, q), (r, s) in gaps], np.int64) - equal
    equal = np.zeros(len(chain) - 1, np.int64)
    x, y = np.array(chain, np.int64).T
    across, down = x[1:] - x[:-1], y[1:] - y[:-1]
    shifted = across != down
    # Seeds equally far apart in both documents are compared in one go.
    edges = [0, *(np.flatnonzero(shifted) + 1).tolist(), len(x)]
    for first, end in itertools.pairwise(edges):
        if end - first > 1:
            p, q = int(x[first]), int(y[first])
            size = int(x[end - 1]) - p
            total = np.zeros(size + 1, np.int64)
            np.cumsum(a[p : p + size] == b[q : q + size], out=total[1:])
            total = total[x[first:end] - p]
            equal[first : end - 1] = total[1:] - total[:-1]
    for n in np.flatnonzero((equal * 2 < across) | shifted).tolist():
        equal[n] = common_words(a[x[n] : x[n + 1]], b[y[n] : y[n + 1]])
    return equal, np.maximum(across, down) - equal


def reach(a: np.ndarray, b: np.ndarray, cost: float) -> tuple[int, int]:
    """How far two stretches run alike from their start, and how many words are equal there.

    An unlike word costs as much as ``cost`` equal ones earn.
    """
    n = min(len(a), len(b), 4096)
    if not n:
        return 0, 0
    same = a[:n] == b[:n]
    total = np.where(same, 1, -cost).cumsum()
    fallen = np.maximum.accumulate(np.maximum(total, 0)) - total > 4 * cost
    first = int(fallen.argmax())
    if fallen[first]:
        total = total[:first]
    if not len(total):
        return 0, 0
    end = int(total.argmax()) + 1
    return (end, int(np.count_nonzero(same[:end]))) if total[end - 1] > 0 else (0, 0)


def densest(a: np.ndarray, b: np.ndarray, x: int, y: int, min_words: int, min_share: float) -> Iterator[tuple[int, int, int, int, int]]:
    """The stretch around a seed with the most words equal in place, if it is a passage."""
    longest = int(min_words / min_share + 1e-9)
    back, ahead = min(x, y, longest - SEED_WORDS), min(len(a) - x, len(b) - y, longest)
    equal = np.flatnonzero(a[x - back : x + ahead] == b[y - back : y + ahead])
    if len(equal) >= min_words:
        # How many equal words there are from each one on, within the greatest length.
        count = np.searchsorted(equal, equal + longest) - np.arange(len(equal))
        n = int(count.argmax())
        if count[n] >= min_words:
            start, end = int(equal[n]) - back, int(equal[n + count[n] - 1]) + 1 - back
            yield x + start, x + end, y + start, y + end, int(count[n])


def passages(
    a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], min_words: int, min_share: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """The passages along a chain that meet both limits: start and end in both documents, and the words in common.

    Where too few words are equal, the chain is cut at its worst gap and both parts are tried again.
    """
    equal, unlike = between_seeds(a, b, chain)
    parts = [(0, len(chain) - 1)]
    while parts:
        first, last = parts.pop()
        (x, y), (u, v) = chain[first], chain[last]
        # A part ends before the seeds of its neighbours.
        p, q = (chain[first - 1][0] + SEED_WORDS, chain[first - 1][1] + SEED_WORDS) if first else (0, 0)
        r, s = chain[last + 1] if last + 1 < len(chain) else (len(a), len(b))
        inner = int(equal[first:last].sum()) if last > first else 0
        # The usual ends (2) are preferred. Then come the widest: without enough words there, no
        # others can do. Wider ones add missing words, closer ones leave out unlike words.
        found = None
        for cost in (2, 0.5, 1, 4):
            back, before = reach(a[p:x][::-1], b[q:y][::-1], cost)
            ahead, after = reach(a[u:r], b[v:s], cost)
            same, length = before + inner + after, max(u + ahead - x, v + ahead - y) + back
            if cost == 0.5:
                longest = length
            if same >= min_words and same >= min_share * length:
                found = x - back, u + ahead, y - back, v + ahead, same
            if (found and cost != 1) or (cost == 0.5 and same < min_words):
                break
        if found:
            yield found
        elif first < last and longest >= min_words and unlike[first:last].any():
            cut = first + int(unlike[first:last].argmax())
            parts += [(first, cut), (cut + 1, last)]
        else:
            yield from densest(a, b, x, y, min_words, min_share)


def packed(values: np.ndarray) -> bytes:
    """The numbers as bytes, all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(part, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for part in parts])


def dealt(seed: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The rows packed by bucket of their seed: the bucket, and each column as bytes."""
    bucket = (seed % U64(BUCKETS)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
    columns = [column[order] for column in ((seed // U64(BUCKETS)).astype(np.uint32), *columns)]
    for n in np.flatnonzero(np.diff(edges)).tolist():
        yield n, *(packed(column[edges[n] : edges[n + 1]]) for column in columns)


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(new)


def seeds_in_several(seed: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The rows, in order of seed and document, whose seed stands in more than one document."""
    order = np.lexsort((doc, seed))
    start = runs(seed[order])
    size = np.diff(np.append(start, len(order)))
    several = doc[order[start]] != doc[order[start + size - 1]]
    return order[np.repeat(several, size)]


class Surroundings:
    """Occurrences of seeds with the words around them, to find those that lie in a common passage.

    A passage has a stretch of at most ``min_words / min_share`` words of which ``min_words`` are
    common. The words that are not part them into few runs, so a certain number of short runs
    of words is common too. If an occurrence leaves out less than that number of its most
    frequent short runs, one of the others still leads to each partner. So a seed that stands in
    many documents does not lead to all pairs of them, and no partner is lost.
    """

    def __init__(self, seed: np.ndarray, doc: np.ndarray, around: np.ndarray, min_words: int, min_share: float):
        self.doc, self.around, self.min_words = doc, around, min_words
        self.longest = int(min_words / min_share + 1e-9)
        self.lacking = self.longest - min_words
        start = runs(seed)
        self.size = np.diff(np.append(start, len(seed)))
        self.group = np.repeat(np.arange(len(start)), self.size)
        self.first = start[self.group]

    def alike(self, a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
        """Whether a stretch around the seeds has enough words in common, up to ``shift`` places apart."""
        out = np.zeros(len(a), bool)
        for n in range(0, len(a), 4_000):
            x, y = self.around[a[n : n + 4_000]], np.pad(self.around[b[n : n + 4_000]], ((0, 0), (shift, shift)))
            common = np.zeros(x.shape, bool)
            for by in range(2 * shift + 1):
                common |= x == y[:, by : by + x.shape[1]]
            total = np.pad(np.cumsum(common & (x > 0), axis=1, dtype=np.int16), ((0, 0), (1, 0)))
            out[n : n + 4_000] = (total[:, self.longest :] - total[:, : -self.longest]).max(axis=1) >= self.min_words
        return out

    def partners(self) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences, and those in earlier documents they may share a passage with: one that surely does, or all."""
        rows = np.arange(len(self.doc))
        partner = np.full(len(rows), -1)
        for other in (self.first, *(np.maximum(rows - step, 0) for step in (1, 2, 4, 8))):
            open_rows = np.flatnonzero((partner < 0) & (self.group == self.group[other]) & (self.doc[other] < self.doc))
            fit = open_rows[self.alike(open_rows, other[open_rows], 0)]
            partner[fit] = other[fit]
        sure = np.flatnonzero(partner >= 0)
        found = [(sure, partner[sure])]
        left = np.flatnonzero((partner < 0) & (self.doc > self.doc[self.first]))
        few = self.size[self.group[left]] <= FEW
        for own, other in itertools.chain(self.all_earlier(left[few]), self.with_common_runs(left[~few])):
            fit = self.doc[other] < self.doc[own]
            own, other = own[fit], other[fit]
            fit = self.alike(own, other, self.lacking)
            found.append((own[fit], other[fit]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def all_earlier(self, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        count = left - self.first[left]
        yield np.repeat(left, count), spread(self.first[left], count) if len(left) else left

    def with_common_runs(self, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs with a short run in common that is not among the most frequent ones."""
        if not len(left):
            return
        # The longest runs of which some must be common, and how many.
        length, common = next((n, c) for n in (3, 2, 1) if (c := self.min_words - (n - 1) * (self.lacking + 1)) > 0)
        members = np.flatnonzero(np.isin(self.group, self.group[left]))
        words = np.lib.stride_tricks.sliding_window_view(self.around[members], length, axis=1)
        keys = self.group[members, None].astype(np.int64)
        for n in range(length):
            keys = keys << 8 | words[:, :, n]
        keys[(words == 0).any(axis=2)] = -1
        flat = keys.ravel()
        order = np.argsort(flat, kind="stable")
        holder, flat = members[order // keys.shape[1]], flat[order]
        once = runs(flat, holder)
        holder, flat = holder[once], flat[once]
        mine = keys[np.searchsorted(members, left)]
        low = np.searchsorted(flat, mine)
        often = np.where(mine < 0, 0, np.searchsorted(flat, mine, "right") - low)
        rare = np.lexsort((low, often), axis=1)[:, : 1 - common or None]
        low, often = np.take_along_axis(low, rare, 1), np.take_along_axis(often, rare, 1)
        often[:, 1:][low[:, 1:] == low[:, :-1]] = 0
        # In parts of bounded size.
        part = np.cumsum(often.sum(axis=1)) // 2_000_000
        for rows in np.split(np.arange(len(left)), runs(part)[1:]):
            count = often[rows].ravel()
            if count.any():
                other = holder[spread(low[rows].ravel(), count)]
                own = np.repeat(np.repeat(left[rows], often.shape[1]), count)
                earlier = other < own
                pairs = np.unique(own[earlier] * len(self.doc) + other[earlier])
                yield pairs // len(self.doc), pairs % len(self.doc)


def shared_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_share: float = MIN_SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Passages of documents that an earlier document (by id) holds too, exactly or nearly.

    Returns ``doc``, ``start``, ``end``, ``other``, ``other_start``, ``other_end`` (word numbers
    from 0, ends exclusive) and ``equal``, the words in common: at least ``min_words``, and at
    least ``min_share`` of the longer side. Every document with such a passage has a row with
    one that holds the passage before it. Repeats inside one document do not count. Missing
    texts and ids are ignored, as are other columns; ids are whole numbers, one for each text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = texts.where("doc IS NOT NULL AND text IS NOT NULL")

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text in rows:
            words = word_hashes(text)
            if len(words) >= min_words:
                # Sixteen bits tell words apart well enough in runs and between common seeds; 0 is no word.
                yield doc, len(words), digest(words), (words % U64(0xFFFF) + U64(1)).astype("<u2").tobytes()

    # Of equal texts only the first is searched; the others hold all of it.
    every = stage(map_rows(texts, read, "doc long, n long, digest binary, words binary", 256), "words")
    firsts = every.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = every.select("doc", "n", "digest").join(firsts, "digest").where("doc > first").select("doc", "n", "first")
    with shuffle_files_freed(docs.sparkSession):
        copies = stage(copies, "copies")
    words = every.select("doc", "words").join(copies.select("doc"), "doc", "left_anti")

    def sample(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for doc, own in itertools.chain(rows, [(None, b"")]):
            if own:
                at, seed = seeds(np.frombuffer(own, "<u2"))
                held.append((seed, np.full(len(at), doc), at.astype(np.int32)))
                size += len(at)
            if held and (size > HELD_SEEDS or not own):
                yield from dealt(*(np.concatenate(part) for part in zip(*held, strict=True)))
                held, size = [], 0

    def several(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, part in itertools.groupby(rows, key=lambda row: row[0]):
            _, *columns = zip(*part, strict=True)
            seed, doc, at = (unpacked(column, kind) for column, kind in zip(columns, (np.uint32, np.int64, np.int32), strict=True))
            seed = seed.astype(U64) * U64(BUCKETS) + U64(bucket)
            chosen = seeds_in_several(seed, doc)
            yield from zip(doc[chosen].tolist(), at[chosen].tolist(), seed[chosen].view(np.int64).tolist(), strict=True)

    sampled = map_rows(words, sample, "bucket int, seed binary, doc binary, at binary", 64)
    shared = map_rows(sampled.repartition("bucket").sortWithinPartitions("bucket"), several, "doc long, at int, seed long", 1 << 14)

    side = int(min_words / min_share + 1e-9) - SEED_WORDS

    def surround(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for doc, places, found, own in itertools.chain(rows, [(None, [], [], b"")]):
            if own:
                at = np.array(places)
                padded = np.pad((np.frombuffer(own, "<u2") % 255 + 1).astype(np.uint8), side)
                around = np.lib.stride_tricks.sliding_window_view(padded, 2 * side + SEED_WORDS)[at]
                held.append((np.array(found).view(U64), np.full(len(at), doc), at.astype(np.int32), around))
                size += len(at)
            if held and (size > HELD_SEEDS // 8 or not own):
                yield from dealt(*(np.concatenate(part) for part in zip(*held, strict=True)))
                held, size = [], 0

    def compare_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, part in itertools.groupby(rows, key=lambda row: row[0]):
            _, *columns, around = zip(*part, strict=True)
            seed, doc, at = (unpacked(column, kind) for column, kind in zip(columns, (np.uint32, np.int64, np.int32), strict=True))
            around = np.concatenate([np.frombuffer(a, np.uint8).reshape(2 * side + SEED_WORDS, -1).T for a in around])
            order = np.lexsort((at, doc, seed))
            doc, at = doc[order], at[order]
            own, other = Surroundings(seed[order], doc, around[order], min_words, min_share).partners()
            yield from zip(doc[own].tolist(), at[own].tolist(), doc[other].tolist(), at[other].tolist(), strict=True)

    def seed_pairs(found: DataFrame) -> DataFrame:
        """Occurrences of the same seed that may lie in a common passage."""
        found = found.groupBy("doc").agg(F.collect_list(F.struct("at", "seed")).alias("seeds")).join(every, "doc")
        placed = map_rows(found.select("doc", "seeds.at", "seeds.seed", "words"), surround, "bucket int, seed binary, doc binary, at binary, around binary", 64)
        placed = placed.repartition("bucket").sortWithinPartitions("bucket")
        return map_rows(placed, compare_seeds, "doc long, at int, other long, other_at int", 1 << 14)

    def link(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, other, own, its in rows:
            # One row for each pair of documents, as their words are sent with it.
            found = [list(zip(*chain, strict=True)) for chain in chains(list(zip(own, its, strict=True)))]
            yield doc, other, [{"xs": list(xs), "ys": list(ys)} for xs, ys in found]

    schema = "doc long, other long, chains array<struct<xs: array<int>, ys: array<int>>>"
    with shuffle_files_freed(docs.sparkSession), temporary_tables():
        shared = stage(shared, "common-seeds")
        portions = min(PORTIONS, 1 + shared.count() // PORTION_SEEDS)
        # Each portion has seeds of every bucket.
        portion = F.floor(F.col("seed") / BUCKETS) % portions
        pairs = [stage(seed_pairs(shared.where(portion == n)), "seed-pairs") for n in range(portions)]
        pairs = functools.reduce(DataFrame.union, pairs)
        pairs = pairs.groupBy("doc", "other").agg(F.collect_list(F.struct("at", "other_at")).alias("pairs"))
        pairs = pairs.select("doc", "other", "pairs.at", "pairs.other_at")
        linked = stage(map_rows(pairs, link, schema, 4096), "chains", keep=True)

    both = linked.join(every.select("doc", F.col("words").alias("own")), "doc")
    both = both.join(every.select(F.col("doc").alias("other"), F.col("words").alias("its")), "other")

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, other, linked_seeds, own, its in rows:
            a, b = np.frombuffer(own, "<u2"), np.frombuffer(its, "<u2")
            for chain in linked_seeds:
                for start, end, *its_part in passages(a, b, list(zip(chain["xs"], chain["ys"], strict=True)), min_words, min_share):
                    yield doc, start, end, other, *its_part

    rows = map_rows(
        both.select("doc", "other", "chains", "own", "its"), compare,
        "doc long, start long, end long, other long, other_start long, other_end long, equal long", 4096,
    )
    zero = F.lit(0).cast("long")
    rows = rows.union(copies.select("doc", zero, "n", "first", zero, "n", "n"))
    # A passage inside another one of the document, or found in several others, is not reported again.
    earlier = Window.partitionBy("doc").orderBy("start", F.desc("end"), "other", "other_start")
    covered = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("covered", covered).where("covered IS NULL OR end > covered").drop("covered")
