"""Hard negatives equal those of a search that scores every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.llm import hard_negatives
from ticklake.session import ensure_checkpoint_dir


def plain(rows, is_anchor, k=5):
    out = set()
    for a, label, vector in rows:
        if not is_anchor(a):
            continue
        scored = sorted(((-int(np.dot(vector, v)), i, l) for i, l, v in rows if i != a))
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [(i, -s) for s, i, l in scored if l != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, r, i, -p, s) for r, (i, s) in enumerate(fits[:k], 1)}
    return out


def made_up(seed, n, spread):
    """Clustered vectors of different lengths, with ties and repeats."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 12))
    vectors = centres[draw.integers(0, 6, n)] + spread * draw.normal(size=(n, 12))
    vectors = np.floor(20 * vectors * draw.choice([0.2, 1, 3], n)[:, None])
    vectors[n // 2:n // 2 + 20] = vectors[0]
    return [(i, int(draw.integers(0, 4)), v) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_equals_scoring_every_row(spark, monkeypatch, spread):
    ensure_checkpoint_dir(spark)
    for name, size in (("TILE_ROWS", 150), ("TILE_ANCHORS", 20), ("BUCKET_ROWS", 32)):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up(1, 500, spread)
    table = spark.createDataFrame([(i, l, v.tolist()) for i, l, v in rows], "id long, label int, vector array<double>")
    got = {tuple(r) for r in hard_negatives.mine(table, F.col("id") % 10 == 0).collect()}
    assert got == plain(rows, lambda i: i % 10 == 0) and got


def test_coordinate_ranges_spare_most_rows_and_lose_none():
    rows = made_up(2, 2_000, 0.1)
    ids, labels, vectors = (np.array(x) for x in zip(*rows))
    anchor = vectors[7]
    unit = anchor / np.linalg.norm(anchor)
    taken = 0
    for bucket in hard_negatives.buckets(ids, labels, vectors):
        lengths = np.linalg.norm(bucket.vectors, axis=1)
        near = bucket.vectors @ unit >= 0.95 * lengths
        found = bucket.candidates(unit, np.argsort(-np.abs(unit))[:hard_negatives.FOCUS], 0.95)
        assert not (near & (lengths > 0) & ~found).any()
        taken += found.sum()
    assert taken < 0.4 * len(rows)


def test_odd_rows(spark):
    """Nulls, non-finite and short vectors, repeated ids and clashing columns; made up for the test."""
    ensure_checkpoint_dir(spark)
    rows = [(0, 1, [2.0, 1.0], 7), (0, 1, [2.0, 1.0], 7), (1, 1, [2.0], 7), (2, 2, [2.0, 0.0], 7), (3, None, [9.0, 9.0], 7), (4, 2, None, 7),
            (5, 2, [float("nan"), 1.0], 7), (6, 2, [None, 1.0], 7), (None, 2, [2.0, 0.0], 7), (7, 2, [], 7), (8, 2, [float("inf")], 7)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>, tile int")
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 4.0, 4.0)]
    assert hard_negatives.mine(table.limit(0), F.col("id") == 0).count() == 0
