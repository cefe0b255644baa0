"""Benchmark decontamination by latent semantic retrieval.

Benchmark items and stretches of documents are compared as TF-IDF vectors in a
latent space, which a randomised singular value decomposition finds from the
items: each step multiplies by the items' matrix where its rows lie, and only
the narrow products are added up.  A document holds an item if their longest
common subsequence covers nearly all of it, or most of it together with its
answer, the words it ends with.  So reworded passages are found too.

That rule sets a least dot product for every item, and rare words of which at
least one must be there.  Places that reach both are candidates and are read
word by word, so none that the rule accepts is passed over, however long the
item is.

All words of all documents are searched, in overlapping stretches that are
``STRETCH`` words longer than twice the item.  Words are hashed to ``FEATURES`` columns, and their document
frequencies come from the whole table.  Items are taken in blocks of at most
about ``BLOCK``, with one pass over the documents a block, so what is broadcast
has a fixed bound.

Defined results for odd rows: null and empty texts and items hold nothing;
repeated documents are reported as often as given, repeated items once; null
ids stay null; an empty table or benchmark gives an empty result.  Extra
columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
BLOCK = 250
POWER_STEPS = 2
STRIDE = 16
STRETCH = 2 * STRIDE
VERBATIM, REWORDED = 0.9, 0.6
ANSWER_WORDS = 6
MARKS = ".,;:!?\"()"


def columns(text: str | None, distinct: bool = False) -> np.ndarray:
    """The hashed columns of a text's words, without case and punctuation, in order or once each."""
    text = (text or "").lower()
    for mark in MARKS:
        text = text.replace(mark, " ")
    words = text.encode().split()
    if distinct:
        words = list(set(words))
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % FEATURES


def common_words(item: np.ndarray, stretch: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per item word."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in stretch.tolist():
        if m := places.get(w):
            hit = row & m
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def inverse_frequencies(documents: DataFrame, text_col: str) -> np.ndarray:
    """The IDF weight of every column, from all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[columns(text, distinct=True)] += 1
            rows += len(batch)
        held = found.nonzero()[0]
        yield pd.DataFrame({"feature": np.append(held, -1), "n": np.append(found[held], rows)})

    counts = documents.select(F.col(text_col).alias("text")).mapInPandas(count, "feature long, n long")
    total = counts.groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    by = np.zeros(FEATURES + 1)
    by[total["feature"]] = total["n"]
    return np.log((by[-1] + 1) / (by[:-1] + 1)) + 0.01


def latent_space(items: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors (word, axis) of the items' TF-IDF rows, from a column ``text``."""
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(vocabulary), rank)))[0]
    context = items.sparkSession.sparkContext
    for _ in range(POWER_STEPS + 1):
        shared = context.broadcast((basis, vocabulary, idf))

        def product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            basis, vocabulary, idf = shared.value
            found = np.zeros_like(basis)
            for batch in batches:
                for text in batch["text"]:
                    row = _vector(columns(text), vocabulary, idf)
                    found += np.outer(row, row @ basis)
            yield pd.DataFrame({"part": [found.tobytes()]})

        parts = items.select("text").coalesce(context.defaultParallelism).mapInPandas(product, "part binary")
        total = reduce(np.add, (np.frombuffer(r.part).reshape(basis.shape) for r in parts.toLocalIterator()))
        basis = np.linalg.qr(total)[0]
    return basis


def _vector(words: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray) -> np.ndarray:
    row = np.bincount(np.searchsorted(vocabulary, words), idf[words], len(vocabulary))
    return row / np.linalg.norm(row)


def fewest(length: int, share: float) -> int:
    """The smallest number of words that is at least ``share`` of ``length``."""
    return int((np.arange(length + 1) / length < share).sum())


def least_product(adds: np.ndarray) -> float:
    """The smallest dot product with an item that a text holding it can have, from what each item word adds."""
    n = len(adds)
    answer, rest = adds[-ANSWER_WORDS:], np.sort(adds[:-ANSWER_WORDS])
    reworded = answer.sum() + rest[: max(0, fewest(n, REWORDED) - ANSWER_WORDS)].sum()
    return min(reworded, np.sort(adds)[: fewest(n, VERBATIM)].sum())


def key_words(item: np.ndarray, idf: np.ndarray) -> set[int]:
    """Rare words of an item; every text that holds the item has one of them."""
    rare, answer = item[np.argsort(-idf[item], kind="stable")], item[-ANSWER_WORDS:]
    missing = len(item) - fewest(len(item), VERBATIM)
    return {*rare[: missing + 1].tolist(), int(answer[idf[answer].argmax()])}


def overlap(item: np.ndarray, stretch: np.ndarray) -> float:
    """The share of an item that a stretch holds, or 0 if that isn't enough."""
    share = common_words(item, stretch) / len(item)
    answer = item[-ANSWER_WORDS:]
    held = share >= VERBATIM or share >= REWORDED and common_words(answer, stretch) == len(answer)
    return share if held else 0.0


class Index:
    """One block of items, ready to search texts for."""

    def __init__(self, texts: list[str], idf: np.ndarray, space: np.ndarray, vocabulary: np.ndarray):
        self.items = [columns(t) for t in texts]
        latent = np.array([_vector(w, vocabulary, idf) for w in self.items]) @ space
        latent /= np.linalg.norm(latent, axis=1, keepdims=True) + 1e-12
        #: What one word adds to the dot product with each item; the last row is for words of no item.
        self.adds = np.vstack([(space * idf[vocabulary, None]) @ latent.T, np.zeros(len(texts))]).astype(np.float32)
        self.row = np.full(FEATURES, len(vocabulary))
        self.row[vocabulary] = np.arange(len(vocabulary))
        self.idf = idf
        # The margin covers rounding.
        self.least = np.array([0.999 * least_product(self.adds[self.row[w], k]) for k, w in enumerate(self.items)])
        self.reach = np.array([STRETCH + 2 * len(w) for w in self.items])
        self.keyed: dict[int, list[int]] = {}
        for k, item in enumerate(self.items):
            for w in key_words(item, idf):
                self.keyed.setdefault(w, []).append(k)
        self.is_key = np.zeros(FEATURES, bool)
        self.is_key[list(self.keyed)] = True

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(place of a key word, item) wherever the words around are close enough to the item."""
        at = np.flatnonzero(self.is_key[words])
        pairs = np.array([(p, k) for p, w in zip(at.tolist(), words[at].tolist()) for k in self.keyed[w]]).reshape(-1, 2)
        rows = self.row[words] if len(pairs) else None
        for first in range(0, len(pairs), 256):
            place, item = pairs[first : first + 256].T
            start = np.maximum(place - self.reach[item], 0)
            width = np.minimum(place + self.reach[item], len(words)) - start
            offset = np.cumsum(width) - width
            around = np.arange(width.sum()) + np.repeat(start - offset, width)
            product = np.add.reduceat(self.adds[rows[around], np.repeat(item, width)], offset)
            near = product >= self.least[item]
            yield from zip(place[near].tolist(), item[near].tolist())

    def search(self, words: np.ndarray) -> list[dict]:
        """The items that a text holds, each with its best cosine and overlap."""
        found: dict[int, dict] = {}
        read = set()
        for place, k in self.candidates(words):
            item, n = self.items[k], len(self.items[k])
            # A stretch can't hold more than the text around it, which is read first.
            if not overlap(item, words[max(0, place - self.reach[k]) : place + self.reach[k]]):
                continue
            first = max(0, place - n - STRETCH + 1)
            for start in range(-(-first // STRIDE) * STRIDE, min(place + n + 1, len(words)), STRIDE):
                if (k, start) in read:
                    continue
                read.add((k, start))
                stretch = words[max(0, start - n) : start + STRETCH + n]
                if share := overlap(item, stretch):
                    best = found.get(k, {"overlap": 0.0, "cosine": 0.0})
                    found[k] = {"item": k, "cosine": max(self.cosine(k, stretch), best["cosine"]),
                                "overlap": max(share, best["overlap"])}
        return list(found.values())

    def cosine(self, k: int, stretch: np.ndarray) -> float:
        """Cosine between an item and the run of as many words in a stretch that has most in common with it."""
        n = min(len(self.items[k]), len(stretch))
        sums = np.append(0, np.cumsum(self.adds[self.row[stretch], k], dtype=float))
        products = sums[n:] - sums[:-n]
        at = int(products.argmax())
        run, times = np.unique(stretch[at : at + n], return_counts=True)
        return float(products[at] / np.linalg.norm(times * self.idf[run]))


def leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds: ids, cosine and overlap."""
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(
        F.col("text").rlike(r"[^\s.,;:!?\"()]")).distinct()
    kinds = {c: documents.schema[id_col].dataType if c == id_col else items.schema["item"].dataType for c in (id_col, item_col)}
    found = spark.createDataFrame([], ", ".join(f"`{c}` {t.simpleString()}" for c, t in kinds.items())
                                  + ", cosine double, overlap double")
    blocks = math.ceil(items.count() / BLOCK)
    idf = inverse_frequencies(documents, text_col) if blocks else None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        rows = some.orderBy("item", "text").collect()
        if not rows:
            continue
        vocabulary = np.unique(np.concatenate([columns(r.text) for r in rows]))
        space = latent_space(some, vocabulary, idf, min(len(rows), len(vocabulary)))
        held = _search(documents, id_col, text_col, Index([r.text for r in rows], idf, space, vocabulary))
        names = spark.createDataFrame([(k, r.item) for k, r in enumerate(rows)], f"at int, of {kinds[item_col].simpleString()}")
        found = found.union(held.join(F.broadcast(names), F.col("item") == F.col("at")).select("id", "of", "cosine", "overlap"))
    return found


def _search(documents: DataFrame, id_col: str, text_col: str, index: Index) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item:int,cosine:double,overlap:double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.search(columns(t)) for t in texts], dtype=object)

    return documents.select(F.col(id_col).alias("id"), F.inline_outer(search(F.col(text_col)))).where("item is not null")
