"""Hard negatives against a brute-force search. All vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from scholarframe.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, positives=5, negatives=10):
    good = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, _ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for anchor, a, label in good:
        if anchor % 4:
            continue
        scored = [(-sum(x * y for x, y in zip(a, v, strict=False)), i, other) for i, v, other in good]
        near = sorted(row for row in scored if row[2] == label and row[1] != anchor)[:positives]
        for p, positive, _ in near:
            inside = sorted((s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p)
            for rank, (s, i) in enumerate(inside[:negatives], 1):
                found.add((anchor, positive, rank, i, -p, -s))
    return found


def made_up_rows(seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for n in range(400):
        centre = rng.choice(centres)
        # Coarse components make many scores equal.
        rows.append((n, [round(4 * (c + rng.gauss(0, 0.3))) / 4 for c in centre], rng.randrange(3), "x"))
    rows += [(1000, None, 1, "x"), (1004, [1.0, None], 1, "x"), (1008, [math.nan] * 6, 1, "x"), (1012, [math.inf] * 6, 1, "x")]
    rows += [(1016, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x"), (1020, [2.0, 1.0], 2, "x"), (1024, [0.0] * 6, 0, "x"), (1028, [], 0, "x")]
    return rows


@pytest.mark.parametrize(("block", "last_anchor"), [(7, 60), (4096, 2000)])
def test_equals_brute_force(spark, block, last_anchor):
    rows = [row for row in made_up_rows(3) if row[0] is None or row[0] % 4 or row[0] < last_anchor]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives(df, F.col("vec_id") % 4 == 0, block_anchors=block).collect()
    expected = brute_force(rows)
    assert len(found) == len(expected) > 100
    assert {tuple(row) for row in found} == expected


def test_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 4 == 0).collect() == []
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, "x")], SCHEMA)
    assert hard_negatives(one, F.col("vec_id") % 4 == 0).collect() == []
