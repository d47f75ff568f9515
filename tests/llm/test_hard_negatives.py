"""Hard negatives against sorting all scores, on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragloom.llm import hard_negatives as hn

SCHEMA = "id long, vector array<double>, label int"


def all_scores(anchors, rows, limit=hn.MAX_SCORE):
    """Sorts every row by its score, computed with Python's integers."""
    usable = sorted({
        (i, tuple(math.floor(256 * x) for x in v), label)
        for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(256 * x) for x in v)
    })
    wanted = {i for i, _, _ in anchors}
    out = []
    for a in usable:
        if a[0] not in wanted:
            continue
        scored = [(max(-limit, min(limit, sum(x * y for x, y in zip(a[1], r[1])))), r) for r in usable if len(r[1]) == len(a[1])]
        scored.sort(key=lambda s: (-s[0], s[1][0]))
        for p, pos in [s for s in scored if s[1] != a and s[1][2] == a[2]][:5]:
            fit = [s for s in scored if s[1][2] != a[2] and 80 * p <= 100 * s[0] <= 100 * p][:5]
            out += [(a[0], pos[0], k, neg[0], p, n) for k, (n, neg) in enumerate(fit, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, with ties, repeats and odd rows."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(3)]
    out = [(i, [c + rng.gauss(0, 0.1) for c in centres[i % 3]], rng.randrange(3)) for i in range(150)]
    out += [(200 + i, out[i][1], out[i][2]) for i in range(20)]  # ties
    out += out[:5]  # repeated rows
    out += [(300, None, 1), (301, [], 1), (302, [None] * 6, 1), (303, [math.nan] * 6, 2), (304, [math.inf] * 6, 2)]
    out += [(305, [0.1] * 6, None), (None, [0.1] * 6, 1), (306, [0.0] * 6, 1), (307, [1e307] * 6, 1)]
    out += [(310 + i, [1e5 * (i + 1), 3.0, -1e9, 0.5, 0.0, 2.0], i % 2) for i in range(8)]  # large components
    out += [(330 + i, [0.5, 0.5 + i / 100], i % 2) for i in range(8)]  # shorter vectors
    return out


@pytest.mark.parametrize("tile", [hn.TILE_ROWS, 20])
def test_equals_sorting_all_scores(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(hn, "TILE_ROWS", tile)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("clash")).withColumn("score", F.lit(0))
    anchors = [r for r in rows if r[0] is not None and r[0] % 5 == 0]
    got = hn.mine_hard_negatives(table.filter("id % 5 = 0"), table)
    assert sorted(map(tuple, got.collect())) == (want := all_scores(anchors, rows))
    assert len(want) > 100


def test_empty_tables(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert hn.mine_hard_negatives(table.limit(0), table).count() == 0
    assert hn.mine_hard_negatives(table, table.limit(0)).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for size, top in ((1, 1), (64, 140), (64, 1 << 15), (768, 255), (3, 1 << 25)):
        a, r = rng.integers(-top, top, (7, size)), rng.integers(-top, top, (11, size))
        assert (hn.packed_products(a, r) == a @ r.T).all()
    big = np.array([[10**30, -5], [3, 4]], dtype=object)
    assert (hn.packed_products(big, big) == big @ big.T).all()
    zero = np.zeros((2, 3), np.int64)
    assert (hn.packed_products(zero, zero) == 0).all()
