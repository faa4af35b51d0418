"""Count the tokens of whole texts with a compiled finite-state tokenizer.

A byte-pair vocabulary with word ends is compiled into a deterministic transducer. It reads
one symbol of a word at a time, and every transition carries the change in the number of
tokens. States are built on first use. The rule behind them: the last token of a prefix is the
one vocabulary entry that ends there and stays apart from the last token before it.

A text is read in chunks. A chunk maps the open word it is entered with to a token count and
the open word it leaves, and such maps compose in any order, so the counts of all chunk starts
follow from a prefix scan over the maps.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from scholarframe.llm.rows import map_rows, worker_cache

WORD_END = "</w>"
CHUNK_CHARS = 1 << 16
# Words and states that a worker remembers; a full table starts anew, which costs only time.
CACHED_WORDS = 300_000
CACHED_STATES = 100_000
NEVER = float("inf")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordTransducer:
    """Reads the symbols of one word and counts its byte-pair tokens."""

    def __init__(self, merges: Iterable[tuple[str, str]], symbols: Iterable[str]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made_of: dict[str, tuple[str, str]] = {}
        for left, right in self.ranks:
            self.made_of.setdefault(left + right, (left, right))
        self.tokens = {*symbols, *self.made_of}
        #: Beginnings of longer tokens: only these stay open.
        self.beginnings = {token[:k] for token in self.made_of for k in range(1, len(token))}
        self.edge = lru_cache(1 << 17)(self._edge)
        self.reset()

    def reset(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]
        self.states: list[tuple] = [(("", None, 0),)]
        self.numbers = {self.states[0]: 0}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank that ends it."""
        parts, until = [], NEVER
        while True:
            parts.append((token, until))
            if token not in self.made_of:
                return parts[::-1]
            until = self.ranks[self.made_of[token]]
            token = self.made_of[token][side]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins two neighbouring tokens across their border."""
        a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.ranks.get((x, y), NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def arc(self, state: int, symbol: str) -> tuple[int, int]:
        """Build the transition of a state: the next state and the change in the token count."""
        still_open, last, count = [], None, 0
        for partial, before, behind in self.states[state]:
            piece = partial + symbol
            if piece in self.beginnings:
                still_open.append((piece, before, behind))
            if last is None and piece in self.tokens and (before is None or self.stay_apart(before, piece)):
                last, count = piece, behind + 1
        after = (*((piece, before, behind - count) for piece, before, behind in still_open), ("", last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.arcs.append({})
        self.arcs[state][symbol] = self.numbers[after], count
        return self.numbers[after], count

    def count(self, symbols: str) -> int:
        """Tokens of one word, given as one character for each byte."""
        if len(self.states) > CACHED_STATES:
            self.reset()
        arcs, state, total = self.arcs, 0, 0
        for symbol in (*symbols[:-1], symbols[-1] + WORD_END):
            state, change = arcs[state].get(symbol) or self.arc(state, symbol)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does: its first and last open words, and the tokens between them.

    ``last`` is None when the chunk has no blank, so that ``first`` is all of it.
    """

    first: str
    tokens: int
    last: str | None


class TokenCounter(dict):
    """Counts tokens as the vocabulary file prescribes: normalisation, word split, merges.

    As a mapping it gives the tokens of a run, a stretch of text whose ends are blanks or the
    ends of the text; short runs are remembered.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        if spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError("the vocabulary must be a byte-pair one with word ends")
        self.symbols = byte_symbols()
        merges = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"])
        self.words = WordTransducer(merges, [s + end for s in self.symbols for end in ("", WORD_END)])
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = regex.compile("(" + "|".join(special) + ")") if special else None

    def __missing__(self, run: str) -> int:
        parts = self.special.split(run) if self.special else [run]
        count = len(parts) // 2  # the odd parts are special tokens, one token each
        for part in parts[::2]:
            # Case is mapped character by character: no final sigma at a word's end.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for piece in self.pieces.findall(plain.lower()):
                count += self.words.count(piece if piece.isalnum() and piece.isascii() else self.as_symbols(piece))
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(run) < 64:
            self[run] = count
        return count

    def as_symbols(self, piece: str) -> str:
        return "".join([self.symbols[b] for b in piece.encode()])

    def chunk_map(self, chunk: str) -> ChunkMap:
        runs = chunk.split(" ")
        if len(runs) == 1:
            return ChunkMap(chunk, 0, None)
        return ChunkMap(runs[0], sum(map(self.__getitem__, runs[1:-1])), runs[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.last is None:
            return ChunkMap(a.first + b.first, b.tokens, b.last)
        if b.last is None:
            return ChunkMap(a.first, a.tokens, a.last + b.first)
        return ChunkMap(a.first, a.tokens + self[a.last + b.first] + b.tokens, b.last)

    def closed(self, whole: ChunkMap) -> int:
        """Tokens of a text that consists of just these chunks."""
        return self[whole.first] + whole.tokens + (self[whole.last] if whole.last else 0)

    def scan(self, text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[ChunkMap]:
        """The map of each prefix of the text that ends with a chunk; the last one is the whole text."""
        maps = (self.chunk_map(text[k : k + chunk_chars]) for k in range(0, max(len(text), 1), chunk_chars))
        return accumulate(maps, self.compose)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        for whole in self.scan(text, chunk_chars):
            pass
        return self.closed(whole)


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens and UTF-8 bytes of every whole text: the id, ``n_bytes``, ``n_tokens``.

    ``tokenizer_json`` is the content of a tokenizer file. No begin or end tokens are added;
    special strings inside a text count as one token. A missing text counts as an empty one, a
    repeated row gives a repeated result, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    key = f"token_counter_{hash(tokenizer_json)}"

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = worker_cache(key, lambda: TokenCounter(shared.value))
        for doc_id, text in rows:
            text = text or ""
            yield doc_id, len(text.encode()), counter.count(text)

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), task, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
