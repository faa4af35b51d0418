"""Remove every byte that belongs to a long string occurring more than once in a corpus.

A repeated string of ``MATCH_BYTES`` holds the same anchor wherever it stands: the short string
inside it with the lowest hash. Anchors that occur once are dropped, so only text around
repeated anchors is compared. There, the text after and before each occurrence is sorted as a
suffix array. Two suffixes are compared by prefix polynomial hashes: binary search finds their
common extension in a few steps, whatever its length, within a merge sort; the extensions of
neighbours are then verified byte by byte. From the sorted order follows, for every window
around an anchor, whether it occurs again.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarframe.llm.rows import map_rows
from scholarframe.llm.similar_sets import POWERS, U64, prefix_hashes, range_hashes
from scholarframe.session import stage

MATCH_BYTES = 200
ANCHOR_BYTES = 32
# Long texts are searched for anchors in overlapping parts of this size.
PART_BYTES = 1 << 20
# Occurrences sorted at a time; whole groups of equal anchors stay together.
SORTED_AT_ONCE = 1 << 13
# Places that a task gathers before it hands on each different surrounding once.
GATHERED_PLACES = 1 << 17


def anchors(text: bytes, match: int = MATCH_BYTES, size: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the lowest-hash anchor of every window of ``match`` bytes, each once."""
    raw, span = np.frombuffer(text, np.uint8), match - size + 1
    found: dict[int, int] = {}
    for first in range(0, max(1, len(raw) - match + 1), PART_BYTES - match):
        part = raw[first : first + PART_BYTES]
        if len(part) < match:
            continue
        at = np.arange(len(part) - size + 1)
        hashes = range_hashes(prefix_hashes(part), at, at + size)
        # The position breaks ties: of equal anchors in a window the first one counts.
        order = (hashes & ~U64(PART_BYTES - 1)) | at.astype(U64)
        blocks = np.full(-(-len(order) // span) * span, ~U64(0))
        blocks[: len(order)] = order
        blocks = blocks.reshape(-1, span)
        to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        from_start = np.minimum.accumulate(blocks, axis=1).ravel()
        windows = len(order) - span + 1
        lowest = np.minimum(to_end[:windows], from_start[span - 1 : span - 1 + windows])
        lowest = lowest[np.concatenate(([True], lowest[1:] != lowest[:-1]))]
        chosen = (lowest & U64(PART_BYTES - 1)).astype(np.int64)
        found.update(zip((chosen + first).tolist(), hashes[chosen].view(np.int64).tolist(), strict=True))
    return np.array(list(found), np.int64), np.array(list(found.values()), np.int64)


class Suffixes:
    """Suffixes of a text, each with a limited length, compared by hashes."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, limits: np.ndarray, salt: int = 0):
        self.text, self.starts, self.limits = text, starts, limits
        self.prefix = prefix_hashes(text.astype(np.int64) + 256 * salt)
        self.down = POWERS.reach(len(self.prefix))[1]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common extension of pairs of suffixes, by binary search."""
        a, b = self.starts[i], self.starts[j]
        low, high = np.zeros(len(i), np.int64), np.minimum(self.limits[i], self.limits[j])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            equal = (self.prefix[a + middle] - self.prefix[a]) * self.down[a] == (
                self.prefix[b + middle] - self.prefix[b]
            ) * self.down[b]
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def order(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Below 0 where suffix i comes before suffix j, 0 where they are equal."""
        common = self.common(i, j)
        ends = (common == self.limits[i]) | (common == self.limits[j])
        last = len(self.text) - 1
        a = self.text[np.minimum(self.starts[i] + common, last)].astype(np.int64)
        b = self.text[np.minimum(self.starts[j] + common, last)].astype(np.int64)
        return np.where(ends, self.limits[i] - self.limits[j], a - b)

    def sort(self, base: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Merge sort inside each group; ``base`` and ``size`` give the group of each position."""
        order = np.arange(len(base))
        offset, width = order - base, 1
        while width < size.max(initial=0):
            run = offset // width
            low = np.minimum(base + (run ^ 1) * width, base + size)
            start, high = low.copy(), np.minimum(low + width, base + size)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                sign = self.order(order[middle], order[open_])
                first = (sign < 0) | ((sign == 0) & (run[open_] & 1 == 1))
                low[open_], high[open_] = np.where(first, middle + 1, low[open_]), np.where(first, high[open_], middle)
            merged = np.empty_like(order)
            merged[base + (run >> 1) * 2 * width + offset % width + low - start] = order
            order, width = merged, 2 * width
        return order

    def extensions(self, order: np.ndarray) -> tuple[np.ndarray, bool]:
        """Common extension of each suffix with the one before it, and whether the bytes confirm all."""
        i, j = order[1:], order[:-1]
        common = self.common(i, j)
        for first in range(0, len(i), 4096):
            part = slice(first, first + 4096)
            steps = np.arange(int(common[part].max(initial=0)))
            a = np.minimum(self.starts[i[part], None] + steps, len(self.text) - 1)
            b = np.minimum(self.starts[j[part], None] + steps, len(self.text) - 1)
            if ((self.text[a] != self.text[b]) & (steps < common[part, None])).any():
                return common, False
        return np.concatenate(([0], common)), True


def sorted_suffixes(
    text: np.ndarray, starts: np.ndarray, limits: np.ndarray, base: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order and common extensions; a hash collision makes it start anew with other hashes."""
    for salt in itertools.count():
        suffixes = Suffixes(text, starts, limits, salt)
        order = suffixes.sort(base, size)
        common, confirmed = suffixes.extensions(order)
        if confirmed:
            common[base == np.arange(len(base))] = 0  # groups are not compared with each other
            return order, common
    raise AssertionError


def repeated_reach(
    group: list[int], before: list[bytes], after: list[bytes], match: int, places: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """For each surrounding of an anchor, how far repeated windows around it start before it.

    Equal anchors are neighbours and share a number in ``group``; ``places`` tells how often a
    surrounding occurs. Gives the nearest and the farthest start; the farthest is -1 where no
    window of ``match`` bytes occurs again.
    """
    n = len(group)
    numbers = np.array(group)
    firsts = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1])))
    size = np.diff(np.append(firsts, n))
    base, size = np.repeat(firsts, size), np.repeat(size, size)
    left, right = (np.array([len(part) for part in side]) for side in (before, after))
    ahead = np.frombuffer(b"".join(after) or b"\0", np.uint8)
    back = np.frombuffer(b"".join([part[::-1] for part in before]) or b"\0", np.uint8)
    by_right, common_right = sorted_suffixes(ahead, np.cumsum(right) - right, right, base, size)
    by_left, common_left = sorted_suffixes(back, np.cumsum(left) - left, left, base, size)
    nearest, farthest = np.full(n, match), np.full(n, -1)
    right_class, left_class = np.empty(n, np.int64), np.empty(n, np.int64)
    is_first = base == np.arange(n)
    for start in range(int(left.max(initial=0)) + 1):
        # Windows that start this far before the anchor are equal if both their parts are.
        whole = np.flatnonzero((left >= start) & (right >= match - start))
        if not len(whole):
            continue
        right_class[by_right] = np.cumsum((common_right < match - start) | is_first)
        left_class[by_left] = np.cumsum((common_left < start) | is_first)
        keys = right_class[whole] * (n + 1) + left_class[whole]
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = whole[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
        nearest[again] = np.minimum(nearest[again], start)
        farthest[again] = start
    # Where all of a surrounding occurs again, so does every window in it.
    often = (np.array(places) > 1) & (left + right >= match)
    nearest, farthest = np.where(often, np.maximum(0, match - right), nearest), np.where(often, left, farthest)
    return nearest, farthest


def packed_texts(texts: DataFrame) -> DataFrame:
    """The same ids with compressed texts; a third less is shuffled than Spark's own compression leaves."""

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text in rows:
            yield doc, zlib.compress(text, 1)

    doc, text = texts.columns
    return map_rows(texts, pack, f"`{doc}` {texts.schema[doc].dataType.simpleString()}, `{text}` binary")


def repeated_spans(docs: DataFrame, match: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``spans``: where documents hold strings of ``match`` bytes that occur again.

    Spans are byte offsets in UTF-8, sorted, ends exclusive; they may overlap. An occurrence may
    be anywhere else, in the same document too. Documents without such a string have no row.
    Ids are whole numbers, one for each document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.encode(text_col, "UTF-8").alias("text"))
    texts = texts.where(F.octet_length("text") >= match)

    def find(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text in rows:
            for at, anchor in zip(*(part.tolist() for part in anchors(text, match)), strict=True):
                yield doc, at, anchor

    found = stage(map_rows(texts, find, "doc long, at long, anchor long", 1 << 14), "anchors")
    often = found.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
    wanted = found.join(often, "anchor").groupBy("doc").agg(F.collect_list(F.struct("anchor", "at")).alias("places"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Copies and repetitive texts have the same surroundings again and again: each is sent once.
        gathered: dict[tuple, list[tuple[int, int]]] = {}
        size = 0
        for doc, packed, places in rows:
            text = zlib.decompress(packed)
            for place in places:
                at = place["at"]
                around = place["anchor"], text[max(0, at - match + ANCHOR_BYTES) : at], text[at : at + match]
                gathered.setdefault(around, []).append((doc, at))
            size += len(places)
            if size > GATHERED_PLACES or len(gathered) > GATHERED_PLACES // 8:
                yield from ((*around, found) for around, found in gathered.items())
                gathered, size = {}, 0
        yield from ((*around, found) for around, found in gathered.items())

    around = map_rows(
        packed_texts(texts).join(wanted, "doc").select("doc", "text", "places"), cut,
        "anchor long, before binary, after binary, places array<struct<doc: long, at: long>>", 1024,
    )

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        part: list[tuple] = []
        for _, group in itertools.groupby(rows, key=lambda row: row[0]):
            part += group
            if len(part) >= SORTED_AT_ONCE:
                yield from spans(part)
                part = []
        if part:
            yield from spans(part)

    def spans(part: list[tuple]) -> Iterator[tuple]:
        # Several tasks may have sent the same surrounding.
        merged: dict[tuple, list] = {}
        for *around, places in part:
            merged.setdefault(tuple(around), []).extend(places)
        group, before, after = zip(*merged, strict=True)
        nearest, farthest = repeated_reach(group, before, after, match, [len(found) for found in merged.values()])
        for k, places in enumerate(merged.values()):
            if farthest[k] >= 0:
                for place in places:
                    yield place["doc"], place["at"] - int(farthest[k]), place["at"] - int(nearest[k]) + match

    around = around.repartition("anchor").sortWithinPartitions("anchor")
    repeats = map_rows(around, compare, "doc long, start long, end long", 4096)
    return repeats.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_repeats(docs: DataFrame, match: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes``, ``removed`` (maximal spans of removed bytes) and ``kept`` (the other bytes).

    One row for each document row. A missing text is an empty one. The cuts may fall inside a
    character, so ``kept`` is binary. Other columns are ignored.
    """
    spans = stage(repeated_spans(docs, match, id_col, text_col), "repeats").withColumnRenamed("doc", "__doc")
    texts = docs.select(F.col(id_col), F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b"")).alias("__text"))

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, packed, found in rows:
            text = zlib.decompress(packed)
            removed, kept, at = [], [], 0
            for span in found or ():
                if removed and span["start"] <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], span["end"])
                else:
                    removed.append(dict(span))
            for span in removed:
                kept.append(text[at : span["start"]])
                at = span["end"]
            yield doc, len(text), removed, b"".join([*kept, text[at:]])

    id_type = docs.schema[id_col].dataType.simpleString()
    joined = packed_texts(texts).join(spans, F.col(id_col) == F.col("__doc"), "left").select(id_col, "__text", "spans")
    schema = f"`{id_col}` {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_rows(joined, task, schema)
