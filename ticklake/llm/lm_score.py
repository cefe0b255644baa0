"""Language-model scores by masked pseudo-likelihood.

A small network sees the two tokens on either side of a masked one and predicts
it.  A document's score is the sum, over all its tokens, of the log-probability
of the token given its neighbours.  Fluent text scores high, shuffled words and
junk score low.

Tokens are pieces of words.  The ``KNOWN`` most useful ones, whole frequent words
among them, come from the counts of all words of the whole table; what they
don't cover is spelled in bytes.  So every word has tokens that no other word
has.  Tokens are dealt to classes, and the network
predicts the class first and then the token in it, which costs two short
softmaxes instead of one long one.

Every word of all documents is masked once in training.  The documents' tokens
are written to the shared checkpoint folder once.  Each of ``ROUNDS`` rounds
masks its own share of them: every partition trains a copy of the network, and
the copies are averaged, weighted by masked tokens.

Defined results for odd rows: a null or empty text has no words, the sum 0 and
a null mean; repeated rows are scored alike; an empty table gives an empty
result.  Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES, PER_CLASS = 32, 32
TOKENS = CLASSES * PER_CLASS
BYTES = 0xF8  # UTF-8 uses none from here on
KNOWN = TOKENS - BYTES - 1
SIDE = 2
WIDTH = 16
ROUNDS = 3
FIRST_BATCH, BATCH = 256, 16384
RATE = 0.1
CHUNK = 1 << 14
PIECE_BYTES = 6
HELD_WORDS = 500_000
MERGE_TASKS = 16


def plain_words(text: str | None) -> list[str]:
    return [w.strip(".,;:!?\"'()") or w for w in (text or "").lower().split()]


class Tokens:
    """Words to token numbers: the longest known pieces from left to right, else single bytes; 0 is the edge of a text.

    A blank marks the start of a word, so no piece reaches into the next one.
    """

    def __init__(self, known: Iterable[bytes]):
        self.pieces = ahocorasick.Automaton()
        for token, piece in enumerate([*(bytes([b]) for b in range(BYTES)), *known]):
            self.pieces.add_word(piece.decode("latin-1"), token + 1)
        self.pieces.make_automaton()

    def found(self, words: Iterable[str]) -> Iterator[tuple[int, int]]:
        """(place of its last byte, token) for all words joined, a blank before each."""
        joined = "".join(f" {w}" for w in words).encode("utf-8", "replace").decode("latin-1")
        return self.pieces.iter_long(joined)

    def __getitem__(self, word: str) -> list[int]:
        return [token for _, token in self.found([word])]

    def of(self, words: list[str]) -> np.ndarray:
        """The tokens of a text's words between ``SIDE`` edges on either side."""
        edge = [0] * SIDE
        return np.array([*edge, *[token for _, token in self.found(words)], *edge], np.int16)


def windows(tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours (word, side) and the masked token of the words ``at``."""
    around = [k for k in range(2 * SIDE + 1) if k != SIDE]
    return np.column_stack([tokens[at + k] for k in around]), tokens[at + SIDE]


class Network:
    """Neighbour embeddings, one hidden layer, and a softmax over classes and one over each class's tokens."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.embed = (0.1 * draw.standard_normal((2 * SIDE * TOKENS, WIDTH))).astype(np.float32)
        self.to_class = np.zeros((WIDTH + 1, CLASSES), np.float32)
        self.to_token = np.zeros((CLASSES, WIDTH + 1, PER_CLASS), np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.to_class, self.to_token]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def load(self, flat: np.ndarray) -> Network:
        at = 0
        for w in self.weights():
            w[...] = flat[at : at + w.size].reshape(w.shape)
            at += w.size
        return self

    def hidden(self, near: np.ndarray) -> np.ndarray:
        """Activations, with a constant column for the biases."""
        h = np.ones((len(near), WIDTH + 1), np.float32)
        total = self.embed.take(near[:, 0], 0)
        for k in range(1, 2 * SIDE):
            total += self.embed.take(near[:, k] + k * TOKENS, 0)
        np.tanh(total, out=h[:, :-1])
        return h

    def log_probabilities(self, near: np.ndarray, token: np.ndarray) -> np.ndarray:
        order, parts = _by_class(token)
        h, place = self.hidden(near[order]), token[order] // CLASSES
        likely = _chosen(_softmax(h @ self.to_class), token[order] % CLASSES)
        for c, rows in parts:
            likely[rows] *= _chosen(_softmax(h[rows] @ self.to_token[c]), place[rows])
        found = np.empty(len(token), np.float32)
        found[order] = np.log(np.maximum(likely, 1e-30))
        return found

    def train(self, near: np.ndarray, token: np.ndarray, squares: list[np.ndarray]) -> None:
        """One AdaGrad step on a batch; only the embeddings that occur in it change."""
        order, parts = _by_class(token)
        near, place = near[order], token[order] // CLASSES
        h = self.hidden(near)
        error = _softmax(h @ self.to_class)
        error[np.arange(len(token)), token[order] % CLASSES] -= 1
        back = error @ self.to_class.T
        _step(self.to_class, squares[1], ..., h.T @ error)
        gradient = np.zeros_like(self.to_token)
        for c, rows in parts:
            error = _softmax(h[rows] @ self.to_token[c])
            error[np.arange(len(error)), place[rows]] -= 1
            back[rows] += error @ self.to_token[c].T
            gradient[c] = h[rows].T @ error
        _step(self.to_token, squares[2], ..., gradient)
        back = np.ascontiguousarray((back[:, :-1] * (1 - h[:, :-1] ** 2)).T)
        for k in range(2 * SIDE):
            order = np.argsort(near[:, k], kind="stable")
            ordered = near[order, k]
            first = np.flatnonzero(np.diff(ordered, prepend=-1))
            _step(self.embed, squares[0], ordered[first] + k * TOKENS, np.add.reduceat(back.take(order, 1), first, 1).T)


def _step(weights: np.ndarray, squares: np.ndarray, at: object, gradient: np.ndarray) -> None:
    squares[at] += gradient * gradient
    weights[at] -= RATE * gradient / np.sqrt(squares[at])


def _by_class(token: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts the tokens of a class side by side, and where each class then lies."""
    kind = (token % CLASSES).astype(np.uint8)
    ends = np.cumsum(np.bincount(kind, minlength=CLASSES)).tolist()
    return np.argsort(kind, kind="stable"), [(c, slice(a, b)) for c, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(np.clip(x, -60, 60, out=x), out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


def _chosen(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    return rows[np.arange(len(rows)), at]


def word_counts(documents: DataFrame, text_col: str) -> DataFrame:
    """How often each word occurs in all documents: word, n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(plain_words(text))
                if len(found) >= HELD_WORDS:
                    yield pd.DataFrame(found.items(), columns=["word", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    counted = documents.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def substrings(words: Iterable[str], counts: np.ndarray) -> pd.Series:
    """How often each part of 2 to ``PIECE_BYTES`` bytes occurs in counted words; the bytes make up a part's number."""
    spelled = [f" {w}".encode("utf-8", "replace") for w in words]
    joined = np.frombuffer(b"".join(spelled) + b" " * PIECE_BYTES, np.uint8).astype(np.int64)
    n = len(joined) - PIECE_BYTES
    weight = np.repeat(counts, [len(w) for w in spelled])
    number, inside, parts = joined[:n], np.arange(n), []
    for more in range(1, PIECE_BYTES):
        following = joined[inside + more]
        kept = following != ord(" ")
        inside, number = inside[kept], number[kept] << 8 | following[kept]
        parts.append(pd.Series(weight[inside]).groupby(number).sum())
    return pd.concat(parts)


def frequent_pieces(documents: DataFrame, text_col: str) -> list[bytes]:
    """The pieces that spell the words of all documents best, the most used first."""
    words = word_counts(documents, text_col).checkpoint()

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = substrings(batch["word"], batch["n"].to_numpy())
            yield pd.DataFrame({"part": found.index, "n": found.to_numpy()})

    saved = F.sum("n") * (F.ceil(F.length(F.hex("part")) / 2) - 1)
    best = words.mapInPandas(parts, "part long, n long").groupBy("part").agg(saved.alias("saved"))
    likely = [r.part.to_bytes(8, "big").lstrip(b"\0") for r in best.orderBy(F.desc("saved"), "part").limit(4 * KNOWN).collect()]

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens(likely)
        for batch in batches:
            weight = np.repeat(batch["n"].to_numpy(), [len(w.encode("utf-8", "replace")) + 1 for w in batch["word"]])
            last, token = np.array([*tokens.found(batch["word"])], np.int64).reshape(-1, 2).T
            found = pd.Series(weight[last]).groupby(token).sum()
            yield pd.DataFrame({"token": found.index, "n": found.to_numpy()})

    used = words.mapInPandas(uses, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    most = used.where(F.col("token") > BYTES).orderBy(F.desc("n"), "token").limit(KNOWN).collect()
    return [likely[r.token - BYTES - 1] for r in most]


def packed_tokens(documents: DataFrame, text_col: str, known: list[bytes]) -> DataFrame:
    """The documents with their text replaced by ``n_tokens``, its words, and ``tokens``, the tokens between edges."""
    @F.pandas_udf("n_tokens long, tokens binary")
    def pack(texts: pd.Series) -> pd.DataFrame:
        tokens = Tokens(known)
        words = (plain_words(text) for text in texts)
        return pd.DataFrame([(len(w), tokens.of(w).tobytes()) for w in words], columns=["n_tokens", "tokens"])

    rest = [F.col(c) for c in documents.columns if c != text_col]
    return documents.select(*rest, pack(F.col(text_col)).alias("packed")).select(*rest, "packed.*")


def masked(tokens: np.ndarray, turn: int) -> np.ndarray:
    """The places, as ``windows`` takes them, that a round masks; all rounds together mask every token once."""
    return np.flatnonzero(tokens)[turn::ROUNDS] - SIDE


def fit(packed: DataFrame) -> Network:
    """The network after all rounds of local training and averaging."""
    context = packed.sparkSession.sparkContext
    network = Network()
    for turn in range(ROUNDS):
        start = context.broadcast(network.flat())

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen, draw = Network().load(start.value), 0, np.random.default_rng(turn)
            squares = [np.ones_like(w) for w in own.weights()]
            for batch in batches:
                tokens = np.frombuffer(b"".join(batch["tokens"]), np.int16)
                places = draw.permutation(masked(tokens, turn))
                while len(places):  # batches grow as the network settles
                    size = min(BATCH, FIRST_BATCH + seen // 16)
                    own.train(*windows(tokens, places[:size]), squares)
                    seen += len(places[:size])
                    places = places[size:]
            if seen:
                yield pd.DataFrame({"n": [seen], "weights": [own.flat().tobytes()]})

        def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, seen = np.zeros(start.value.size), 0
            for batch in batches:
                for n, weights in zip(batch["n"], batch["weights"]):
                    total += n * np.frombuffer(weights, np.float32)
                    seen += n
            if seen:
                yield pd.DataFrame({"n": [seen], "weights": [(total / seen).astype(np.float32).tobytes()]})

        copies = packed.select("tokens").mapInPandas(learn, "n long, weights binary").repartition(MERGE_TASKS)
        parts = copies.mapInPandas(merge, "n long, weights binary").collect()
        if parts:
            network.load(np.average([np.frombuffer(r.weights, np.float32) for r in parts], 0, [r.n for r in parts]))
    return network


def score(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens`` (its words), summed ``log_likelihood`` and its mean per word."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = packed_tokens(rows, "text", frequent_pieces(documents, text_col)).checkpoint()
    network = documents.sparkSession.sparkContext.broadcast(fit(packed))

    @F.pandas_udf("double")
    def evaluate(rows: pd.Series) -> pd.Series:
        """The sums of a batch's documents, predicted together."""
        tokens = np.frombuffer(b"".join(rows), np.int16)
        document = np.repeat(np.arange(len(rows), dtype=np.int32), rows.map(len) // 2)
        places, total = np.flatnonzero(tokens), np.zeros(len(rows))
        for at in range(0, len(places), CHUNK):
            part = places[at : at + CHUNK]
            found = network.value.log_probabilities(*windows(tokens, part - SIDE))
            total += np.bincount(document[part], found, len(rows))
        return pd.Series(total)

    scored = packed.select("id", "n_tokens", evaluate("tokens").alias("log_likelihood"))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "log_likelihood",
                         F.try_divide("log_likelihood", "n_tokens").alias("mean_log_likelihood"))
