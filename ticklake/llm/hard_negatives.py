"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors are searched against all rows in tiles, each of a bounded number of
rows and anchors, so no task holds more and nothing passes through the driver.

Within a tile the search prunes by length and coordinates.  Rows lie in buckets
by the length of their vectors, and a bucket keeps a sorted list of every
coordinate of its unit vectors.  To reach a given score, a row's angle to the
anchor must be small enough; so each coordinate has a feasible range around the
anchor's.  The ranges of the anchor's largest coordinates are looked up in the
lists, the sets of rows they give are intersected, and only those are scored.
The score to reach rises as good rows are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 8_192
TILE_ANCHORS = 16_384
BUCKET_ROWS = 1_024
FOCUS = 6  # coordinates of the anchor whose ranges are looked up
SLACK = 1e-9  # widens ranges beyond rounding errors

BANDS = "array<struct<band: bigint, low: double, high: double>>"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


class Bucket:
    """Rows of similar length with a sorted list of every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = lengths[0]
        units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(units, axis=0)
        self.values = np.take_along_axis(units, self.order, axis=0)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that can have at least this cosine with the anchor, and maybe others."""
        found = np.ones(len(self.ids), bool)
        if cosine <= 0:
            return found
        widest = np.arccos(min(cosine, 1.0))
        for f in focus:
            angle = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)) - SLACK, np.cos(max(0.0, angle - widest)) + SLACK
            first, last = np.searchsorted(self.values[:, f], [low, high], side="left")
            if last - first < len(found):
                inside = np.zeros(len(found), bool)
                inside[self.order[first:last, f]] = True
                found &= inside
        return found


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets of rows, the longest vectors first."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    parts = (order[i:i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS))
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def search(index: list[Bucket], anchor_id: int, label: int, anchor: np.ndarray, bands: list[tuple[float, float]],
           best: int, same_label: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each band of scores, ids and scores of the ``best`` highest rows in it; ties by smaller id."""
    length = np.linalg.norm(anchor)
    unit = anchor / length if length else anchor
    focus = np.argsort(-np.abs(unit))[:FOCUS]
    found = [(np.empty(0, np.int64), np.empty(0)) for _ in bands]
    needed = [low for low, _ in bands]
    for bucket in index:
        reach = length * bucket.longest
        least = min(needed)
        if least > reach * (1 + SLACK):
            break  # all further rows are shorter still
        rows = bucket.candidates(unit, focus, least / reach - SLACK if reach else 0.0)
        rows &= (bucket.labels == label) == same_label
        rows &= bucket.ids != anchor_id
        ids, scores = bucket.ids[rows], bucket.vectors[rows] @ anchor
        for b, (low, high) in enumerate(bands):
            inside = (scores >= needed[b]) & (scores <= high)
            if inside.any():
                all_ids, all_scores = np.r_[found[b][0], ids[inside]], np.r_[found[b][1], scores[inside]]
                top = np.lexsort((all_ids, -all_scores))[:best]
                found[b] = all_ids[top], all_scores[top]
                if len(top) == best:
                    needed[b] = found[b][1][-1]
    return found


def _search_tile(rows: pd.DataFrame, anchors: pd.DataFrame, best: int, same_label: bool) -> Iterator[pd.DataFrame]:
    width = max([0, *rows["vector"].map(len), *anchors["anchor_vector"].map(len)])
    index = buckets(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width))
    vectors = _matrix(anchors["anchor_vector"], width)
    for anchor_id, label, bands, vector in zip(
            anchors["anchor_id"], anchors["anchor_label"], anchors["anchor_bands"], vectors):
        limits = [(b["low"], b["high"]) for b in bands]
        for band, (ids, scores) in zip(bands, search(index, anchor_id, label, vector, limits, best, same_label)):
            yield pd.DataFrame({"anchor_id": anchor_id, "band": band["band"], "id": ids, "score": scores})


def _best_in_bands(rows: DataFrame, anchors: DataFrame, best: int, same_label: bool) -> DataFrame:
    """The ``best`` rows per anchor and band, with their ``rank``.  ``anchors`` has bands of scores."""
    tiles = max(1, -(-rows.count() // TILE_ROWS))
    blocks = max(1, -(-anchors.count() // TILE_ANCHORS))
    deal = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("*", deal("id", tiles).alias("tile"), every(blocks).alias("block")).groupBy("tile", "block")
    right = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in ("id", "label", "vector", "bands")]).select(
        "*", every(tiles).alias("tile"), deal("anchor_id", blocks).alias("block")).groupBy("tile", "block")

    def tile(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        parts = list(_search_tile(a, b, best, same_label)) if len(a) and len(b) else []
        return pd.concat(parts) if parts else pd.DataFrame({"anchor_id": [], "band": [], "id": [], "score": []})

    found = left.cogroup(right).applyInPandas(tile, "anchor_id long, band long, id long, score double")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score just below.

    ``rows`` has ``id``, ``label`` (integers) and ``vector``; ``is_anchor``
    chooses the anchors among them.  A row's score is its inner product with
    the anchor, and of equal scores the smaller id comes first.  Positives are
    an anchor's ``positives`` best other rows of its label.  A negative scores
    at most as much as the positive and at least ``least_percent`` of it, so a
    positive below zero has none.

    Rows with a NULL id, label or vector, or a component that is NULL, NaN or
    infinite, take no part.  Of rows that share an id, the smallest by label
    and vector does.  Shorter vectors count as ending in zeros.  Other columns
    are ignored.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"),
                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    whole = whole.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    whole = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    whole = whole.checkpoint()
    others = whole.select("id", "label", "vector")
    anchors = whole.where("is_anchor").select("id", "label", "vector")

    anything = F.expr(f"cast(array(struct(0, double('-infinity'), double('infinity'))) as {BANDS})")
    best = _best_in_bands(others, anchors.withColumn("bands", anything), positives, same_label=True).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    low = F.col("positive_score") * least_percent / 100
    band = F.struct(F.col("positive_id").alias("band"), low.alias("low"), F.col("positive_score").alias("high"))
    bands = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(band).cast(BANDS).alias("bands"))
    found = _best_in_bands(others, anchors.join(bands, "id"), negatives, same_label=False)
    return found.withColumnRenamed("band", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
