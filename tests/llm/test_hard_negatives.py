"""Hard negatives against a version that scores every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from marketlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, id int"


def brute_force(rows, is_anchor, positives, negatives):
    used = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    for i, vector, label in used:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), j, other == label) for j, v, other in used if j != i)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            for rank, (n, negative, _) in enumerate(fits[:negatives], 1):
                yield (i, positive, rank, negative, -p, -n)


@pytest.mark.parametrize("block", [1000, 7])
def test_negatives_equal_brute_force(spark, block):
    random.seed(8)
    centres = [[random.gauss(0, 0.2) for _ in range(8)] for _ in range(4)]
    rows = [(i, [x + random.gauss(0, 0.1) for x in random.choice(centres)], random.randrange(3)) for i in range(400)]
    # Made-up odd rows: missing parts, no components, zeros, short and long vectors, and many copies of one.
    rows += [(None, [0.1] * 8, 1), (401, None, 1), (402, [0.1] * 8, None), (403, [0.1, None], 1), (404, [math.nan] * 8, 1),
             (405, [math.inf] * 8, 1), (410, [], 1), (420, [0.0] * 8, 2), (430, [0.3] * 3, 0), (440, [0.2] * 12, 1), (450, [900.0] * 8, 1)]
    rows += [(i, centres[0], i % 2) for i in range(500, 900)]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, table.where("vec_id % 10 = 0"), positives=4, negatives=3, block=block)
    want = sorted(brute_force(rows, lambda i: i % 10 == 0, 4, 3))
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).collect() == []
    alone = spark.createDataFrame([(100, [1.0], 1, "x", 1)], SCHEMA)
    assert mine_hard_negatives(alone, alone).collect() == []
