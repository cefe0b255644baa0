"""Periodic runs equal those that trying every start and period finds."""

import numpy as np
import pytest

from ticklake.llm import periodic


def plain_lyndon(words):
    """Longest Lyndon word from each place: a word smaller than all of its own endings."""
    words = list(words)
    lengths = []
    for i in range(len(words)):
        lengths.append(max(n for n in range(1, len(words) - i + 1)
                           if all(words[i:i + n] < words[i + k:i + n] for k in range(1, n))))
    return lengths


def plain_runs(words):
    """Runs by definition: for every period the widest stretches that keep it and no smaller one."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(24, 3 * q):
                if not any(i >= s and i + length <= s + m and q % p == 0 for s, m, p in found):
                    found[i, length, q] = None
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts(kind, seed):
    draw = np.random.default_rng(seed)
    if kind == "few words":
        return draw.integers(0, 2, 200)
    if kind == "nested":
        inner = np.tile(draw.integers(0, 3, 2), 13)
        return np.r_[np.tile(np.r_[inner, draw.integers(0, 5, 4)], 4), draw.integers(0, 5, 9)]
    word = draw.integers(0, 50, draw.integers(1, 30))
    return np.r_[draw.integers(0, 50, 40), np.tile(word, 30)[: 3 * len(word) + 30], draw.integers(0, 50, 40)]


@pytest.mark.parametrize("seed", range(8))
def test_lyndon_lengths_by_definition(seed):
    draw = np.random.default_rng(seed)
    words = draw.integers(0, 1 + seed % 4, 45)
    assert periodic.lyndon_lengths(words) == plain_lyndon(words)
    assert periodic.lyndon_lengths(-words) == plain_lyndon(-words)


@pytest.mark.parametrize("kind", ["few words", "nested", "one loop"])
@pytest.mark.parametrize("seed", range(12))
def test_runs_by_definition(kind, seed):
    words = texts(kind, seed)
    assert periodic.runs_of(words) == plain_runs(words.tolist())


def test_search_finds_all_runs_of_texts_set_end_to_end():
    made = [texts(k, s) for s in range(25) for k in ("few words", "nested", "one loop")] + [np.zeros(0, int), np.zeros(30, int)]
    found = list(periodic._search([" ".join(f"w{x}" for x in t) for t in made]))
    for words, (starts, lengths, periods, collapsed) in zip(made, found, strict=True):
        runs = plain_runs(words.tolist())
        assert list(zip(starts, lengths, periods)) == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert collapsed == " ".join(f"w{x}" for i, x in enumerate(words) if i not in dropped)


def test_odd_rows(spark):
    """Nulls, empty texts, repeated rows and columns that clash with results; made up for the test."""
    loop = "na " * 40_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, f"he y {loop}", "x"), (4, f"he y {loop}", "x"), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    got = periodic.periodic_runs(docs).collect()
    assert len(got) == 6 and got[0]["collapsed"] == "" and got[5]["collapsed"] == "a b"
    assert [tuple(r) for r in got[3]["runs"]] == [(1, 40_000, 1)] and got[3] == got[4]
    assert got[3]["collapsed"] == "he y na"
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
