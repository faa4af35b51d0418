"""Write token ids as entropy-coded files and read them back in parallel.

Documents are put in ascending id order, encoded with a tokenizer, and packed into blocks with
a static range asymmetric numeral system. A group of blocks shares one frequency table. In a
block the ids are dealt to interleaved lanes, which are coded side by side with array
operations. Every block stands alone: it has its own lane states, stream and checksum, and
checkpoints from which its later parts can be decoded without the earlier ones.

The files are Parquet, so Spark commits them as a whole. One row is one block.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scholarframe.llm.rows import map_rows, worker_cache
from scholarframe.llm.token_counts import byte_symbols

LANES = 4096
# A block ends with the first document that takes it past this many ids.
BLOCK_TOKENS = 1 << 19
# Blocks that share a frequency table hold about this many ids together.
GROUP_TOKENS = 1 << 22
CHECKPOINT_STEPS = 64
SCALE_BITS = 18
LOWEST = np.uint64(1 << 31)
# Stretches of text that a worker remembers (about 200 MB); a full table starts anew.
CACHED_WORDS = 1_000_000
# How byte-level vocabularies split text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank before more white space: there the split into words depends on what follows.
SPACED = re.compile(r" \s")
# A line end that is not just between two words; any other one is a piece of its own.
LOOSE_LINE_END = re.compile(r"\s\n|\n\s|\A\n|\n\Z")

BLOCK_SCHEMA = (
    "file long, block long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbols binary, "
    "frequencies binary, states binary, stream binary, checkpoints binary, crc32 long"
)


class Table(NamedTuple):
    """Symbols with their frequencies, which add up to 2**SCALE_BITS."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        total = 1 << SCALE_BITS
        if len(symbols) > total // 2:
            raise ValueError("too many different ids for the frequency table")
        frequencies = np.maximum(1, counts[symbols] * total // counts.sum())
        # Rounding leaves a difference: the most frequent ids take it, none going below 1.
        order = np.argsort(-frequencies, kind="stable")
        missing = total - int(frequencies.sum())
        for k in order:
            change = max(missing, 1 - int(frequencies[k]))
            frequencies[k] += change
            missing -= change
            if not missing:
                break
        return cls(symbols.astype(np.uint32), frequencies.astype(np.uint32))

    def starts(self) -> np.ndarray:
        return (np.cumsum(self.frequencies, dtype=np.uint64) - self.frequencies).astype(np.uint64)


def encode_block(slots: np.ndarray, frequencies: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Code table positions: final lane states, stream, checkpoints.

    The last step comes first, so that decoding runs forwards. A checkpoint holds the stream
    position and the lane states before a step.
    """
    states = np.full(LANES, LOWEST, np.uint64)
    steps = -(-len(slots) // LANES)
    shift, half = np.uint64(SCALE_BITS), np.uint64(32)
    words: list[np.ndarray] = []
    written = 0
    marks: list[tuple[int, np.ndarray]] = []
    for step in range(steps - 1, -1, -1):
        now = slots[step * LANES : (step + 1) * LANES]
        x, f = states[: len(now)], frequencies[now]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out = x[full]
        words.append((out & np.uint64(0xFFFFFFFF)).astype("<u4"))
        written += len(out)
        x = np.where(full, x >> half, x)
        whole = x // f
        states[: len(now)] = (whole << shift) + (x - whole * f) + starts[now]
        if step and step % CHECKPOINT_STEPS == 0:
            marks.append((written, states.copy()))
    stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
    checkpoints = b"".join(np.uint64(written - at).tobytes() + saved.tobytes() for at, saved in marks[::-1])
    return states.tobytes(), stream.tobytes(), checkpoints


def decode_block(
    n: int, table: Table, states: bytes, stream: bytes, checkpoints: bytes = b"", from_checkpoint: int = 0
) -> np.ndarray:
    """The ids of a block, or those from its k-th checkpoint on (1 is the first)."""
    frequencies, starts = table.frequencies.astype(np.uint64), table.starts()
    slot_of = np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.frequencies)
    words = np.frombuffer(stream, "<u4").astype(np.uint64)
    x, at, first = np.frombuffer(states, np.uint64).copy(), 0, 0
    if from_checkpoint:
        size = 8 * (LANES + 1)
        saved = np.frombuffer(checkpoints[(from_checkpoint - 1) * size : from_checkpoint * size], np.uint64)
        x, at, first = saved[1:].copy(), int(saved[0]), from_checkpoint * CHECKPOINT_STEPS
    out = np.empty(n - first * LANES, np.uint32)
    mask, shift, half = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), np.uint64(32)
    for start in range(0, len(out), LANES):
        now = x[: min(LANES, len(out) - start)]
        low = now & mask
        slots = slot_of[low]
        out[start : start + len(now)] = slots
        now = frequencies[slots] * (now >> shift) + low - starts[slots]
        short = np.flatnonzero(now < LOWEST)
        now[short] = (now[short] << half) | words[at : at + len(short)]
        at += len(short)
        x[: len(now)] = now
    return table.symbols[out]


class TextEncoder(dict):
    """Encodes whole texts with a byte-level tokenizer and remembers what it has met.

    As a mapping it gives the ids of a stretch of text between blanks. The vocabulary attaches
    one blank to the word after it, so a stretch has the same ids wherever it stands, unless a
    blank is followed by more white space. Such texts, and all texts of other kinds of
    tokenizers, are encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        split = self.tokenizer.pre_tokenizer
        self.by_stretch = (
            self.tokenizer.normalizer is None
            and isinstance(split, ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
        )
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_stretch &= not any(" " in special or "\n" in special for special in self.special)
        self.symbols = byte_symbols()
        self.line_end = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def merge(self, piece: str) -> bytes:
        """The ids of one piece of the split, which the vocabulary merges by itself."""
        symbols = piece.replace(" ", "Ġ") if piece.isascii() and piece.isprintable() else "".join([self.symbols[b] for b in piece.encode()])
        return array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def __missing__(self, stretch: str) -> bytes:
        if self.by_stretch and "\n" in stretch and not LOOSE_LINE_END.search(stretch):
            return self.line_end.join(map(self.__getitem__, stretch.split("\n")))
        if stretch[1:].isalpha() and stretch[0] == " ":
            ids = self.merge(stretch)
        elif stretch[-1:] in (".", ",") and stretch[1:-1].isalpha() and stretch[0] == " ":
            ids = self[stretch[:-1]] + self[stretch[-1]]
        elif any(special in stretch for special in self.special):
            ids = self.whole(stretch)
        else:
            ids = b"".join([self.merge(piece) for piece in PIECES.findall(stretch)])
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(stretch) < 64:
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_stretch or "\0" in text or SPACED.search(text):
            return self.whole(text)
        # Every stretch keeps the blank before it.
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


def write_tokens(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending document order.

    ``end_id`` is appended to each document. A missing text is an empty one; a missing document
    id is written as the lowest; documents with equal ids stand side by side. Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    key = f"text_encoder_{hash(tokenizer_json)}"
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        file, number = TaskContext.get().partitionId(), 0
        group: list[tuple[int, bytes]] = []
        size = 0
        encoder = worker_cache(key, lambda: TextEncoder(shared.value))
        for doc_id, text in rows:
            group.append((doc_id, encoder.encode(text or "") + end))
            size += len(group[-1][1]) // 4
            if size >= GROUP_TOKENS:
                for block in group_blocks(group):
                    yield file, number, *block
                    number += 1
                group, size = [], 0
        for block in group_blocks(group):
            yield file, number, *block
            number += 1

    ordered = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    map_rows(ordered, task, BLOCK_SCHEMA, batch_rows=4).write.parquet(path)


def group_blocks(group: list[tuple[int, bytes]]) -> Iterator[tuple]:
    """The blocks of a group of documents; the first one carries the group's frequency table."""
    if not group:
        return
    everything = np.frombuffer(b"".join(ids for _, ids in group), "<u4")
    if not len(everything):
        yield len(everything), [d for d, _ in group], [0] * len(group), b"", b"", b"", b"", b"", 0
        return
    table = Table.of(everything)
    slot = np.zeros(int(table.symbols[-1]) + 1, np.uint32)
    slot[table.symbols] = np.arange(len(table.symbols))
    frequencies, starts = table.frequencies.astype(np.uint64), table.starts()
    symbols, counts = zlib.compress(table.symbols.tobytes(), 1), zlib.compress(table.frequencies.tobytes(), 1)
    start = first = 0
    end = 0
    for k, (_, ids) in enumerate(group):
        end += len(ids) // 4
        if end - start >= BLOCK_TOKENS or k == len(group) - 1:
            part, members = everything[start:end], group[first : k + 1]
            coded = encode_block(slot[part], frequencies, starts)
            yield (
                end - start, [d for d, _ in members], [len(ids) // 4 for _, ids in members],
                symbols, counts, *coded, zlib.crc32(part.tobytes()),
            )
            start, first = end, k + 1


def checked_block(n: int, symbols: bytes, counts: bytes, states: bytes, stream: bytes, crc32: int) -> np.ndarray:
    """The ids of a stored block; damage raises an error."""
    ids = np.empty(0, np.uint32)
    if n:
        table = Table(*(np.frombuffer(zlib.decompress(part), np.uint32) for part in (symbols, counts)))
        ids = decode_block(n, table, states, stream)
    if zlib.crc32(ids.tobytes()) != crc32:
        raise ValueError("the block does not match its checksum")
    return ids


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Blocks are decoded independently. A block whose ids do not match its checksum fails.
    """
    blocks = spark.read.parquet(path)
    # One row for each file, so that ordering the files is a small job.
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select(F.col("file").alias("f"), (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("block")
    sizes = blocks.select("file", "block", "n_tokens").withColumn("before", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
    starts = sizes.join(files, F.col("file") == F.col("f")).select(
        F.col("file").alias("f"), F.col("block").alias("b"), (F.col("before") + F.col("file_start")).alias("start")
    )

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, _, n, doc_ids, doc_tokens, symbols, counts, states, stream, crc32, start in rows:
            ids = checked_block(n, symbols, counts, states, stream, crc32)
            at = 0
            for doc_id, size in zip(doc_ids, doc_tokens, strict=True):
                yield doc_id, start + at, size, ids[at : at + size].tobytes()
                at += size

    # The starts join the blocks while these are still coded, and so much smaller.
    placed = blocks.join(starts, (F.col("file") == F.col("f")) & (F.col("block") == F.col("b")))
    return map_rows(placed.drop("f", "b", "checkpoints"), task, "doc_id long, start long, n_tokens long, ids binary", 256)
