"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Test questions and answers are normalised to words; each document is normalised the same way
and scanned once. A passage counts from ``words`` consecutive words on. Every such passage
holds one of the item's aligned blocks of half that length, so the automaton needs only those
blocks; a block found in a document is extended word by word to the whole common passage.
Passages are mapped back to word numbers and to character offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarframe.llm.rows import WORD_TABLE, map_rows, matching_words, worker_cache
from scholarframe.session import stage

PASSAGE_WORDS = 10
# Characters of items in one automaton (some hundred MB in a worker at most). A larger
# benchmark takes one pass over the documents for each block of this size.
AUTOMATON_CHARS = 4_000_000
SPANS = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, max_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items, streamed through the driver in blocks of a bounded size."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col))
    block: list[tuple[str, str]] = []
    size = 0
    for item, text in items.where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and size + len(text) > max_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


class PassageFinder:
    """The automaton over a block of items, and the words of those items."""

    def __init__(self, items: list[tuple[str, str]], words: int):
        self.words = words
        self.items = [(item, found) for item, text in items if (found := matching_words(text))]
        half = max(1, (words + 1) // 2)
        places: dict[bytes, list[tuple[int, int]]] = {}
        for n, (_, found) in enumerate(self.items):
            starts = range(0, len(found) - half + 1, half) if len(found) >= words else [0]
            for k in starts:
                block = found[k : k + half] if len(found) >= words else found
                places.setdefault(b" ".join(block), []).append((n, k))
        self.automaton = ahocorasick.Automaton()
        for block, where in places.items():
            # Blanks on both sides keep a block from matching inside longer words.
            self.automaton.add_word(f" {block.decode('latin-1')} ", (block.count(b" ") + 1, where))
        if places:
            self.automaton.make_automaton()

    def passages(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Start and end word of every passage of an item, with the item's id."""
        if not self.items:
            return
        line = f" {b' '.join(words).decode('latin-1')} "
        blanks = None
        reached: dict[tuple[int, int], int] = {}  # how far each item is matched at each shift
        for end, (length, where) in self.automaton.iter(line):
            if blanks is None:
                blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            at = int(np.searchsorted(blanks, end)) - length
            for n, k in where:
                if reached.get((n, at - k), 0) > at:
                    continue
                item, own = self.items[n]
                back = 0
                while k > back and at > back and own[k - back - 1] == words[at - back - 1]:
                    back += 1
                ahead = length
                while k + ahead < len(own) and at + ahead < len(words) and own[k + ahead] == words[at + ahead]:
                    ahead += 1
                reached[n, at - k] = at + ahead
                if back + ahead >= min(self.words, len(own)):
                    yield at - back, at + ahead, item


def word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each matching word, in characters of the original text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    in_word = np.frombuffer(WORD_TABLE, np.uint8)[raw] != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([0], in_word.view(np.int8), [0]))))
    before = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))  # characters begun before a byte
    return before[edges[::2]], before[edges[1::2]]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, with overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = PASSAGE_WORDS,
    automaton_chars: int = AUTOMATON_CHARS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Where documents hold passages of benchmark items: one result row for each document row.

    Returns the id, the columns named in ``keep``, ``n_words``, ``spans`` (word numbers from 0
    and character offsets in the original text, ends exclusive, joined where they overlap) and
    ``items``, the sorted ids of the items found. An item with fewer words than a passage
    counts where all of it occurs; one without words is never found. Missing texts have no
    words. Items that share an id count as one; items without an id share the id ''. All other
    columns of either table are ignored.
    """
    spark = docs.sparkSession
    kept = list(dict.fromkeys((id_col, *keep, text_col)))
    found = docs.select(
        *kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    text_at = kept.index(text_col)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in found.schema)
    for number, block in enumerate(item_blocks(benchmark, item_col, item_text_col, automaton_chars)):
        shared = spark.sparkContext.broadcast(block)

        def task(rows: Iterator[tuple], shared=shared, name=f"passages_{shared._jbroadcast.id()}_{words}") -> Iterator[tuple]:
            finder = worker_cache(name, lambda: PassageFinder(shared.value, words))
            for *row, _, spans, items in rows:
                text = row[text_at]
                own = matching_words(text)
                if passages := list(finder.passages(own)):
                    starts, ends = word_offsets(text)
                    old = [(span["first_word"], span["end_word"]) for span in spans]
                    spans = [
                        {"first_word": a, "end_word": b, "start": int(starts[a]), "end": int(ends[b - 1])}
                        for a, b in joined([*old, *((a, b) for a, b, _ in passages)])
                    ]
                    items = sorted({*items, *(item for _, _, item in passages)})
                yield *row, len(own), spans, items

        found = map_rows(stage(found, "leaks") if number else found, task, schema)
    return found if text_col in (id_col, *keep) else found.drop(text_col)
