"""Remove near-duplicate lines from a corpus, keeping one line of each group.

Lines get MinHash signatures over runs of characters. Bands of the signature are the table
keys; lines that share one are candidates, confirmed by the exact similarity of their
character runs. Confirmed links are joined by distributed union-find, and of each component
the line that stands first in the corpus stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarframe.llm.near_dedup import multipliers
from scholarframe.llm.rows import map_rows
from scholarframe.llm.similar_sets import U64, candidate_clusters, confirmed_groups, mixed, prefix_hashes, range_hashes
from scholarframe.session import stage

RUN_CHARS = 8
# Lines of similarity 0.8 share a band with a probability of 0.991.
BANDS = 9
BAND_ROWS = 4
# Characters of the lines that get their signatures together: few enough for a processor's cache.
CHARS_AT_ONCE = 1 << 16
LINE_SCHEMA = "doc bigint, line_no bigint, id bigint, bands array<long>"


def runs(text: str) -> np.ndarray:
    """The sorted distinct hashes of all runs of characters of a line; a short line is one run."""
    symbols = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    size = min(RUN_CHARS, len(symbols))
    starts = np.arange(len(symbols) - size + 1)
    return np.unique(range_hashes(prefix_hashes(symbols), starts, starts + size) + U64(size))


def line_id(line: str) -> int:
    digest = hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def run_hashes(symbols: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the run of eight characters that starts at each position."""
    hashes = symbols * np.uint32(0x9E3779B1)
    for step, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F)):
        hashes ^= hashes >> np.uint32(15)
        hashes = hashes[:-step] * np.uint32(factor) + hashes[step:]
    hashes ^= hashes >> np.uint32(16)
    hashes *= np.uint32(0x7FEB352D)
    return hashes ^ (hashes >> np.uint32(15))


def band_keys(lines: list[str]) -> np.ndarray:
    """The band keys of many lines at once, each of which has a whole run at least."""
    hashes = run_hashes(np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32))
    sizes = np.array([len(line) for line in lines])
    # Runs that reach into the next line do not count.
    whole = np.ones(len(hashes), bool)
    for back in range(1, RUN_CHARS):
        whole[np.cumsum(sizes)[:-1] - back] = False
    hashes = hashes[whole]
    starts = np.cumsum(sizes - RUN_CHARS + 1) - (sizes - RUN_CHARS + 1)
    lowest, values = np.empty((len(lines), BANDS * BAND_ROWS), U64), np.empty_like(hashes)
    for k, factor in enumerate((multipliers(BANDS * BAND_ROWS) & U64(0xFFFFFFFF)).astype(np.uint32)):
        np.multiply(hashes, factor, out=values)
        lowest[:, k] = np.minimum.reduceat(values, starts)
    bands = mixed(lowest).reshape(len(lines), BANDS, BAND_ROWS) * multipliers(BAND_ROWS)
    return mixed(bands.sum(axis=2, dtype=U64) + np.arange(BANDS, dtype=U64)).view(np.int64)


def similar_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines that are near copies of an earlier one: ``doc``, ``line_no``, ``first_line``.

    Lines are parted by a newline, numbered from 0, and compared without blanks at their ends;
    lines without a character left are no lines. Lines are linked when the sets of their runs
    of eight characters share ``percent`` of their union. ``first_line`` is the hash of the
    line that stays, the one whose document id and line number are smallest. Missing texts have
    no lines; rows without an id are ignored. Of texts with the same id, lines of equal number
    count as one place, so neither of two equal ones there is a copy of the other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = texts.where("doc IS NOT NULL AND text IS NOT NULL")

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        part: list[tuple[int, int, str]] = []
        size = 0
        for doc, text in rows:
            for n, line in enumerate(text.split("\n")):
                line = line.strip()
                if len(line) >= RUN_CHARS:
                    part.append((doc, n, line))
                    size += len(line)
                    if size > CHARS_AT_ONCE:
                        yield from described(part)
                        part, size = [], 0
                elif line:
                    # A line shorter than a run is similar to equal ones only.
                    yield doc, n, line_id(line), None
        if part:
            yield from described(part)

    def described(part: list[tuple[int, int, str]]) -> Iterator[tuple]:
        for (doc, n, line), keys in zip(part, band_keys([line for *_, line in part]).tolist(), strict=True):
            yield doc, n, line_id(line), keys

    lines = stage(map_rows(texts, task, LINE_SCHEMA, 4096), "lines")
    clusters = candidate_clusters(lines.select("id", F.explode("bands").alias("key")))

    # Of equal lines, the text of the first one is fetched.
    first = lines.join(clusters.select(F.col("node").alias("id")), "id").groupBy("id").agg(F.min(F.struct("doc", "line_no")).alias("place"))
    wanted = first.groupBy("place.doc").agg(F.collect_list(F.struct("id", "place.line_no")).alias("wanted"))

    def pick(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, places in rows:
            own = text.split("\n")
            for place in places:
                line = own[place["line_no"]].strip() if place["line_no"] < len(own) else ""
                if line_id(line) == place["id"]:  # not so in other texts with the same document id
                    yield place["id"], len(line), line

    picked = map_rows(texts.join(wanted, "doc").select("text", "wanted"), pick, "id long, n long, text string", 4096)
    picked = stage(picked, "candidate-lines")
    sized = clusters.join(picked.select(F.col("id").alias("node"), "n"), "node")
    groups = confirmed_groups(sized, picked, runs, percent).withColumnRenamed("node", "id")

    # Equal lines are a group too, linked with others or not.
    grouped = lines.select("id", "doc", "line_no").join(groups, "id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "id"))
    kept = grouped.groupBy("component").agg(F.min(F.struct("doc", "line_no", "id")).alias("kept"), F.count("*").alias("c"))
    copies = grouped.join(kept.where("c > 1"), "component").where("doc <> kept.doc OR line_no <> kept.line_no")
    return copies.select("doc", "line_no", F.col("kept.id").alias("first_line"))
