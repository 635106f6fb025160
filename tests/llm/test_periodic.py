"""Runs of repeated words: against every lag of every stretch, and on texts with known repetitions."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from claimlens.llm.periodic import collapse, periodic_runs, runs_of
from claimlens.llm.support import prepare


def every_run(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """All lags at all places; a stretch counts under its smallest period only."""
    codes, found = np.unique(np.array(words), return_inverse=True)[1], {}
    for lag in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes[:-lag] == codes[lag:], [False]]).astype(int)))
        for start, end in edges.reshape(-1, 2).tolist():
            if end + lag - start >= max(least, 2 * lag):
                found.setdefault((start, end + lag), lag)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters, least", [(2, 12), (3, 12), (3, 5), (20, 12), (200, 12), (2, 2)])
def test_runs_equal_those_of_a_search_of_all_lags(letters, least):
    rng = random.Random(letters)
    for _ in range(150):
        words = [rng.randrange(letters) for _ in range(rng.randrange(0, 90))]
        for _ in range(rng.randrange(4)):  # plant repetitions, also inside each other
            if words:
                at, period = rng.randrange(len(words)), rng.randrange(1, 20)
                words[at:at] = (words[at:at + period] * 8)[:rng.randrange(1, 60)]
        assert runs_of(words, least) == every_run(words, least)


def test_only_the_first_period_stays():
    words = "a b c x y x y x y x y x y x y x d".split()
    assert runs_of(words) == [(3, 13, 2)]
    assert collapse(words, runs_of(words)) == "a b c x y d".split()


def test_very_long_repetitive_texts_take_seconds():
    rng = random.Random(1)
    began = time.time()
    assert runs_of(["a"] * 300_000) == [(0, 300_000, 1)]
    phrase = [rng.randrange(50) for _ in range(10_000)]
    assert (0, 200_000, 10_000) in runs_of(phrase * 20)
    runs_of([rng.randrange(4) for _ in range(100_000)])
    assert time.time() - began < 60


def test_odd_rows(spark):
    prepare(spark)
    loop = "go on " * 8
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, loop), (4, loop), (None, loop + "stop"), (5, "é é " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", periodic_runs(docs.text).alias("r")).select("doc_id", "r.*").collect()
    shown = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got]
    assert shown == [(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 16, [(0, 16, 2)], "go on"), (4, 16, [(0, 16, 2)], "go on"),
                     (None, 17, [(0, 16, 2)], "go on stop"), (5, 12, [(0, 12, 1)], "é é")]
    assert docs.limit(0).select(periodic_runs(docs.text)).count() == 0
