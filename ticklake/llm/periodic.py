"""Stretches of text that repeat with a period, and the text with each kept once.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are the same) that no neighbouring word extends, at least 24 words and
three periods long.

Every run holds a Lyndon word of its period's length, under the order of the
words or under the reverse order, that is the longest one starting at its
place.  So both Lyndon arrays name all candidates, one per word and order.
They come straight from the first phase of Baier's suffix sorting, which groups
suffixes by their longest Lyndon prefix; the suffixes are never sorted
further.  A candidate is extended both ways by longest common extensions, and
is a run if it grows long enough.

Most text can't hold a run: all but its first period consists of places where
the next eight words stood shortly before.  Only stretches of such places are
searched, with the words around them that a run there could reach.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS = 24
LEAST_PERIODS = 3
GRAM = 8
# Grams in a row that a run repeats, at least: all that start after its first period.
LEAST_GRAMS = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS - GRAM + 1
BATCH_CHARS = 4_000_000


def lyndon_lengths(words: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Groups of suffixes are taken from the highest to the lowest.  Each member
    points to the nearest place before it in a lower group.  A place that a
    group points to ``k`` times is followed by ``k`` copies of that group's
    Lyndon word, which its own takes in; such places move up into a group of
    their own.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    ranked = np.asarray(words)[order]
    opens = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if n else np.empty(0, int)
    sizes = np.diff(np.r_[opens, n])
    group = np.empty(n, int)
    group[order] = np.repeat(opens, sizes)
    group = group.tolist()  # a group is named by its first place in ``order``
    size = dict(zip(opens.tolist(), sizes.tolist()))
    order = order.tolist()
    place = [0] * n
    for at, i in enumerate(order):
        place[i] = at
    length, lower = [1] * n, [-1] * n

    end = n
    while end:
        first = group[order[end - 1]]
        word = length[order[first]]
        pointed: dict[int, int] = {}
        for i in sorted(order[first:end]):
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, copies in pointed.items():
            moves.setdefault((copies, group[j]), []).append(j)
        for copies, old in sorted(moves, reverse=True):
            top = old + size[old]
            moved = moves[copies, old]
            for j in moved:
                top -= 1
                other, hole = order[top], place[j]
                order[hole], place[other] = other, hole
                order[top], place[j] = j, top
                length[j] += copies * word
            if top > old:
                size[old], size[top] = top - old, len(moved)
                for j in moved:
                    group[j] = top
        end = first
    return length


class Extensions:
    """How far the text goes on equally after, or before, two places.

    Blocks of 1, 2, 4, ... words are named by number, equal blocks alike, so an
    extension is found exactly, block by block.
    """

    def __init__(self, words: np.ndarray):
        self.levels = [np.unique(words, return_inverse=True)[1]]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            half = 1 << len(self.levels) - 1
            names = self.levels[-1]
            pairs = names[:-half].astype(np.int64) * len(words) + names[half:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1])

    def _grow(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        grown = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, step = self.levels[level], 1 << level
            left, right = (a - grown - step, b - grown - step) if back else (a + grown, b + grown)
            fits = left >= 0 if back else right < len(names)
            same = np.zeros(len(a), bool)
            same[fits] = names[left[fits]] == names[right[fits]]
            grown += same * step
        return grown

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from places ``a`` and ``b`` on, where ``a < b``."""
        return self._grow(a, b, back=False)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words just before places ``a`` and ``b``."""
        return self._grow(a, b, back=True)


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and then period."""
    if len(words) < LEAST_WORDS:
        return []
    extend = Extensions(words)
    found = set()
    for ranks in (words, -words):
        period = np.array(lyndon_lengths(ranks))
        start = np.flatnonzero(period * LEAST_PERIODS <= len(words))
        period = period[start]
        other = start + period
        back = extend.before(start, other)
        length = back + period + extend.after(start, other)
        whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.update(zip((start - back)[whole].tolist(), length[whole].tolist(), period[whole].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def repetitive(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """The places where a run can be, as disjoint (start, end), in words of many texts set end to end.

    ``text`` numbers the text of each word.  Equal grams always count as equal;
    unequal ones that share a hash only make a place be searched in vain.
    """
    n = len(words) - GRAM + 1
    if n < 1:
        return
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k].astype(np.uint64) + np.uint64(1)
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    here, earlier = order[1:][again], order[:-1][again]
    inside = (text[earlier] == text[here]) & (text[here] == text[here + GRAM - 1])
    back = np.zeros(n, np.int64)  # words back to the same gram; 0: none
    back[here[inside]] = (here - earlier)[inside]
    mask = back > 0
    reach = lambda size: (size + GRAM - 1) // 2  # longest period of a run with so many repeated grams
    for _ in range(3):  # more rounds would only search less
        starts, ends = _stretches(mask)
        sizes = ends - starts
        limit = np.where(sizes >= LEAST_GRAMS, reach(sizes), 0)
        mask[mask] = back[mask] <= np.repeat(limit, sizes)
    starts, ends = _stretches(mask)
    spans = []
    for a, b in zip(starts.tolist(), ends.tolist()):
        if b - a >= LEAST_GRAMS:
            low, high = np.searchsorted(text, [text[a], text[a] + 1]).tolist()
            spans.append((max(low, a - reach(b - a) - 1), min(high, b + GRAM), int(text[a])))
    opened = None
    for a, b, own in sorted(spans):
        if opened and own == opened[2] and a < opened[1]:
            opened = (opened[0], max(b, opened[1]), own)
            continue
        if opened:
            yield opened[:2]
        opened = (a, b, own)
    if opened:
        yield opened[:2]


def _search(texts: list[str]) -> Iterator[tuple[list[int], list[int], list[int], str]]:
    """Starts, lengths and periods of each text's runs, and its words without the repeats."""
    split = [WORD.findall(t) for t in texts]
    counts = np.array([len(s) for s in split])
    offsets = np.r_[0, np.cumsum(counts)]
    every = np.empty(offsets[-1], object)
    every[:] = [w for s in split for w in s]
    words = pd.factorize(every)[0].astype(np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in repetitive(words, text):
        base = int(offsets[text[a]])
        runs.setdefault(int(text[a]), []).extend((a - base + s, n, p) for s, n, p in runs_of(words[a:b]))
    for i, own in enumerate(split):
        found = runs.get(i, [])
        if found:
            kept = np.ones(len(own), bool)
            for start, length, period in found:
                kept[start + period:start + length] = False
            own = [own[k] for k in np.flatnonzero(kept)]
        yield [r[0] for r in found], [r[1] for r in found], [r[2] for r in found], " ".join(own)


def _batches(texts: Iterable[str | None]) -> Iterator[list[str]]:
    batch, size = [], 0
    for t in texts:
        batch.append(t or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``runs``, an array of (start, length, period) in words, and ``collapsed``, the text without the repeats.

    ``collapsed`` joins the words by one space and drops those that a run holds
    after its first period.  A NULL or empty text has no runs and collapses to
    the empty text.  Every row gets its own result, repeated rows included;
    given columns named ``runs`` or ``collapsed`` are replaced.
    """
    numbers = "array<bigint>"

    @F.pandas_udf(f"start {numbers}, length {numbers}, period {numbers}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [row for batch in _batches(texts) for row in _search(batch)]
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.select(*[docs[c] for c in kept], search(docs[text_col]).alias("_found"))
    return found.select(
        *kept,
        F.arrays_zip("_found.start", "_found.length", "_found.period").alias("runs"),
        F.col("_found.collapsed").alias("collapsed"))
