"""Hard negatives for training embedding models, found through a spanning tree of anchors.

An anchor's positives are its nearest rows of the same label. Its hard negatives are the nearest
rows of other labels whose score lies in a window below that of a positive.

Similar anchors have similar scores: for unit distance, no row's score can change by more than
the row's norm. The anchors of a block are therefore joined in a minimum spanning tree. The
scores of a parent, plus or minus the length of the edge times a row's norm, bound the scores of
its child, and only rows whose bounds meet a window of the child are scored. The windows close
as better rows are found, and no row that could be returned is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarframe.llm.rows import worker_cache
from scholarframe.session import stage

# Anchors in one tree. More anchors take one pass over the rows for each block of this size.
BLOCK_ANCHORS = 4096
# Rows scored at once. The first batches are small, as they close the windows for the others.
FIRST_ROWS, BATCH_ROWS = 64, 1024


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of float64; shorter ones are filled up with zeros, longer ones cut at ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


class AnchorTree:
    """A minimum spanning tree over anchors, as levels of children with their parents and edges."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        n = len(vectors)
        parent, best, depth = np.zeros(n, int), np.full(n, np.inf), np.zeros(n, int)
        waiting, last = np.ones(n, bool), 0
        waiting[0] = False
        for _ in range(n - 1):
            length = squares + squares[last] - 2 * (vectors @ vectors[last])
            nearer = waiting & (length < best)
            best[nearer], parent[nearer] = length[nearer], last
            last = int(np.where(waiting, best, np.inf).argmin())
            waiting[last], depth[last] = False, depth[parent[last]] + 1
        edge = np.linalg.norm(vectors - vectors[parent], axis=1)
        levels = (np.flatnonzero(depth == d) for d in range(1, depth.max() + 1))
        self.levels = [(children, parent[children], edge[children]) for children in levels]

    def scores(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Scores of all anchors with ``rows``; NaN where a score cannot lie between ``low`` and ``high``."""
        norms = np.linalg.norm(rows, axis=1)
        middle = np.empty((len(self.vectors), len(rows)))
        spread = np.zeros_like(middle)
        middle[0] = rows @ self.vectors[0]
        for children, parents, edges in self.levels:
            # The small surplus outweighs rounding in the norms.
            wide = spread[parents] + edges[:, None] * norms * (1 + 1e-9) + 1e-6
            at = middle[parents]
            wanted = (at + wide >= low[children, None]) & (at - wide <= high[children, None])
            some, columns = wanted.any(axis=1), wanted.any(axis=0)
            if some.any():
                inner = np.ix_(some, columns)
                exact = self.vectors[children[some]] @ rows[columns].T
                at[inner] = np.where(wanted[inner], exact, at[inner])
                wide[wanted] = 0
            middle[children], spread[children] = at, wide
        return np.where(spread == 0, middle, np.nan)


class Nearest:
    """The ``k`` best rows for each slot; an anchor has one slot for each of its windows."""

    def __init__(self, k: int, low: np.ndarray, high: np.ndarray):
        self.k, self.low, self.high = k, low.copy(), high
        self.slot, self.score, self.row = np.empty(0, int), np.empty(0), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take the rows of a batch that lie in a window and are not worse than the k-th best so far."""
        found = [(self.slot, self.score, self.row)]
        for window in range(self.low.shape[1]):
            low, high = self.low[:, window, None], self.high[:, window, None]
            anchor, column = np.nonzero(allowed & (scores >= low) & (scores <= high))
            found.append((anchor * self.low.shape[1] + window, scores[anchor, column], ids[column]))
        slot, score, row = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort((row, -score, slot))
        slot, score, row = slot[order], score[order], row[order]
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        place = np.arange(len(slot)) - np.repeat(starts, np.diff(starts, append=len(slot)))
        full = place == self.k - 1
        self.low.reshape(-1)[slot[full]] = score[full]
        kept = place < self.k
        self.slot, self.score, self.row = slot[kept], score[kept], row[kept]


def nearest_rows(
    rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
    k: int, same_label: bool, scale: int,
) -> DataFrame:
    """``slot``, ``score`` and ``id`` of the ``k`` best rows for each window of each anchor of a block.

    ``low`` and ``high`` hold the windows, one row for each anchor. Each task returns its own best
    rows, so what is compared over tasks does not depend on the rows in a task.
    """
    shared = rows.sparkSession.sparkContext.broadcast((ids, labels, vectors, low, high))
    name = f"anchors_{shared._jbroadcast.id()}"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchors, lows, highs = shared.value
        tree = worker_cache(name, lambda: AnchorTree(anchors))
        best, size = Nearest(k, lows, highs), FIRST_ROWS
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                part = batch.slice(start, size)
                start, size = start + size, min(2 * size, BATCH_ROWS)
                own = part.column("id").to_numpy()
                equal = anchor_labels[:, None] == part.column("label").to_numpy()
                allowed = equal & (anchor_ids[:, None] != own) if same_label else ~equal
                found = np.floor(scale * matrix(part.column("vector"), anchors.shape[1]))
                best.offer(tree.scores(found, best.low.min(axis=1), best.high.max(axis=1)), allowed, own)
        yield pa.RecordBatch.from_pydict({"slot": best.slot, "score": best.score.astype(np.int64), "id": best.row})

    found = rows.mapInArrow(task, "slot long, score long, id long")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def anchor_blocks(anchors: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Id, label and vector of the anchors, streamed through the driver in blocks of a bounded size."""
    block: list[tuple] = []
    for row in anchors.toLocalIterator():
        block.append(tuple(row))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchor`` says which rows are anchors. Scores are inner products of the vectors in whole
    numbers of 1/``scale``, rounded down, so they are exact and equal on every machine (below
    2**53). Higher scores come first, then smaller ids. A negative's score lies between the two
    percentages of ``window`` of the positive's score. Rows without an id, label or vector, or with
    a component that is missing or not finite, take no part. Shorter vectors count as filled up
    with zeros. Of rows that repeat an id, one is an anchor, and none is its own positive. Anchors
    without positives, and positives without negatives, have no result rows.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")]
    usable = rows.select(*columns, F.coalesce(anchor, F.lit(False)).alias("anchor")).where(whole)
    usable = stage(usable, "vectors")
    first = usable.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    # Anchors of one label stand together, as their trees have shorter edges.
    ordered = stage(first.select("id", "row.*").orderBy("label", "id"), "anchors")
    usable = usable.select("id", "label", "vector")
    found = []
    for block in anchor_blocks(ordered, block_anchors):
        ids, labels = (np.array(part, np.int64) for part in list(zip(*block, strict=True))[:2])
        vectors = np.floor(scale * matrix(pa.array([row[2] for row in block], pa.list_(pa.float64()))))
        everything = np.full((len(ids), 1), np.inf)
        near = nearest_rows(usable, ids, labels, vectors, -everything, everything, positives, True, scale).collect()
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        pairs = []
        for row in near:
            slot = row["slot"] * positives + row["rank"] - 1
            low.reshape(-1)[slot] = -(-window[0] * row["score"] // 100)
            high.reshape(-1)[slot] = window[1] * row["score"] // 100
            pairs.append((slot, int(ids[row["slot"]]), row["id"], row["score"]))
        if pairs:
            named = spark.createDataFrame(pairs, "slot long, anchor_id long, positive_id long, positive_score long")
            below = nearest_rows(usable, ids, labels, vectors, low, high, negatives, False, scale)
            found.append(stage(below.join(F.broadcast(named), "slot"), "negatives"))
    schema = "slot long, score long, id long, rank int, anchor_id long, positive_id long, positive_score long"
    result = spark.createDataFrame([], schema)
    for part in found:
        result = result.unionByName(part)
    return result.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
