"""Toxicity by a classifier chain over labelled categories.

The categories are predicted one after another by logistic models over the
words of a text and their stems.  Each model also gets the probabilities of the
earlier categories.  For training, these come from models that haven't seen the
document, neither its words nor its labels (out-of-fold predictions), so a later model learns how far an earlier
one can be trusted.

The chain is fitted on at most ``SAMPLE_ROWS`` labelled documents, drawn by a
hash of their ids from the whole table, in one task.  Its words and weights, at
most ``MAX_FEATURES`` a category, are broadcast, and every document is scored
over its whole text.

Defined results for odd rows: a null or empty text has no words and gets the
base rates; null labels count as 0; documents without an id or a label row
aren't trained on; repeated rows are scored alike; with no labelled documents,
or none in a category, its probability is 0.  Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
MAX_FEATURES = 2_000
LEAST_SEEN = 3
FOLDS = 5
STEPS = 150
PENALTY = 1e-4
STEMS = range(4, 9)
THRESHOLD = 0.5
CACHED_WORDS = 500_000


def features(word: str) -> list[str]:
    """A lower-cased word without outer punctuation, its stems, and its punctuation where it has two marks or more."""
    core = word.lower().strip(".,;:!?\"'()|$%&*#")
    found = [core] if core else []
    found += [f"{core[:n]}-" for n in STEMS if n < len(core)]
    if not word[-2:].isalnum() and not word[-2:-1].isalnum():
        found.append(f"*{word[-2:]}")
    return found


class Lookup(dict):
    """Word to the columns of its known features, remembered for repeated words."""

    def __init__(self, columns: dict[str, int]):
        super().__init__()
        self.columns = columns

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = tuple(self.columns[f] for f in features(word) if f in self.columns)
        return found

    def document(self, text: str | None) -> list[int]:
        """The distinct columns that occur in a text."""
        return sorted({c for w in set((text or "").split()) for c in self[w]})


def likely_features(texts: Sequence[str], positive: np.ndarray) -> list[str]:
    """The features that ``LEAST_SEEN`` positive documents have at least."""
    seen = Counter(f for t, y in zip(texts, positive) if y for f in {f for w in set(t.split()) for f in features(w)})
    return [f for f, n in seen.items() if n >= LEAST_SEEN]


def choose(row: np.ndarray, column: np.ndarray, width: int, positive: np.ndarray, use: np.ndarray) -> np.ndarray:
    """The columns that speak most for the positive ones of the rows ``use``, by likelihood ratio.

    Each occurs in ``LEAST_SEEN`` of them at least, and twice as often as elsewhere.
    """
    a = np.bincount(column[(use & positive)[row]], minlength=width).astype(float)
    b = np.bincount(column[(use & ~positive)[row]], minlength=width).astype(float)
    seen = np.flatnonzero(a >= LEAST_SEEN)
    a, b, n, m = a[seen], b[seen], max((use & positive).sum(), 1), max((use & ~positive).sum(), 1)
    both = (a + b) / (n + m)
    gain = a * np.log(a / (n * both)) + b * np.log((b + 0.5) / (m * both + 0.5))
    gain[a / n < 2 * b / m] = 0
    best = np.argsort(-gain, kind="stable")[:MAX_FEATURES]
    return seen[best[gain[best] > 5]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Sparse:
    """Rows of distinct columns, with a few dense columns beside them."""

    def __init__(self, row: np.ndarray, column: np.ndarray, width: int, dense: np.ndarray):
        self.row, self.column, self.n, self.width = row, column, len(dense), width
        self.dense = np.column_stack([dense, np.ones(len(dense))])

    def scores(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.column], self.n) + self.dense @ w[self.width:]

    def gradient(self, error: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(self.column, error[self.row], self.width), self.dense.T @ error])


def logistic(x: Sparse, y: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Weights of a logistic model over the rows ``use``, by Adam on the whole batch."""
    w = np.zeros(x.width + x.dense.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        g = x.gradient(np.where(use, sigmoid(x.scores(w)) - y, 0.0)) / max(use.sum(), 1) + PENALTY * w
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w


def fit_chain(texts: Sequence[str], labels: np.ndarray, folds: np.ndarray) -> list[tuple[int, str, float]]:
    """(category, feature, weight) of the chain; ``<name>`` features are the earlier probabilities and the constant."""
    earlier = np.zeros((len(texts), 0))
    model: list[tuple[int, str, float]] = []
    for k in range(labels.shape[1]):
        y = labels[:, k].astype(bool)
        if not y.any():
            earlier = np.column_stack([earlier, np.zeros(len(y))])
            continue
        likely = likely_features(texts, y)
        lookup = Lookup({f: i for i, f in enumerate(likely)})
        found = [np.array(lookup.document(t), np.int32) for t in texts]
        row, column = np.repeat(np.arange(len(y)), [len(f) for f in found]), np.concatenate(found)

        def fit(use: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Columns chosen and weights learned on the rows ``use`` alone, and the probabilities of all rows."""
            chosen = choose(row, column, len(likely), y, use)
            at = np.full(len(likely), -1)
            at[chosen] = np.arange(len(chosen))
            held = at[column] >= 0
            x = Sparse(row[held], at[column[held]], len(chosen), earlier)
            weights = logistic(x, y, use)
            return chosen, weights, sigmoid(x.scores(weights))

        unseen = np.zeros(len(y))
        for fold in range(FOLDS):
            held = folds == fold
            unseen[held] = fit(~held)[2][held]
        chosen, weights, _ = fit(np.ones(len(y), bool))
        names = [*(likely[i] for i in chosen), *(f"<{i}>" for i in range(k)), "<constant>"]
        model += [(k, name, float(w)) for name, w in zip(names, weights)]
        earlier = np.column_stack([earlier, unseen])
    return model


def train(documents: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str, text_col: str,
          sample_rows: int = SAMPLE_ROWS) -> list[tuple[int, str, float]]:
    """The chain fitted on a bounded sample of the labelled documents."""
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("labelled"), *[
        F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(f"y{k}") for k, c in enumerate(categories)])
    drawn = known.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(drawn), F.col("id") == F.col("labelled")).drop("labelled")

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["id", "text"], ignore_index=True)
        folds = pd.util.hash_array(sample["id"].to_numpy()) % FOLDS
        found = fit_chain(sample["text"], sample[[f"y{k}" for k in range(len(categories))]].to_numpy(), folds)
        return pd.DataFrame(found, columns=["category", "feature", "weight"])

    return [tuple(r) for r in rows.groupBy().applyInPandas(
        fit, "category int, feature string, weight double").collect()]


def score(documents: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per document: id and the probability of each category."""
    model: list[dict[str, float]] = [{} for _ in categories]
    for k, feature, weight in train(documents, labels, categories, id_col, text_col):
        model[k][feature] = weight
    names = list(dict.fromkeys(f for m in model for f in m if f[0] != "<"))
    weights = np.array([[m.get(f, 0.0) for f in names] for m in model]).reshape(len(model), len(names))
    shared = documents.sparkSession.sparkContext.broadcast((model, names, weights))

    @F.pandas_udf("array<double>")
    def chain(texts: pd.Series) -> pd.Series:
        model, names, weights = shared.value
        lookup = Lookup({f: i for i, f in enumerate(names)})

        def one(text: str | None) -> list[float]:
            words = weights[:, lookup.document(text)].sum(1)
            found: list[float] = []
            for k, m in enumerate(model):
                total = words[k] + m.get("<constant>", 0.0) + sum(p * m.get(f"<{i}>", 0.0) for i, p in enumerate(found))
                found.append(float(sigmoid(total)) if m else 0.0)
            return found

        return pd.Series([one(t) for t in texts], dtype=object)

    scored = documents.select(F.col(id_col).alias("id"), chain(F.col(text_col)).alias("p"))
    return scored.select(F.col("id").alias(id_col), *[F.get("p", F.lit(k)).alias(c) for k, c in enumerate(categories)])
