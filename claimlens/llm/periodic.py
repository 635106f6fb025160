"""Passages that repeat themselves word for word without a break, such as stuck generators and copied menu lines.

A run is a stretch of words with a smallest period (words so far apart are equal) that holds at least two periods and
that no neighbouring word extends.  Every word of a run comes at least twice in it, so a word that comes once in a
segment of a document splits that segment; the parts are counted and split anew until nothing changes.  Only what is left
is scanned for lags at which words agree.  For lags from q to 2q it is enough to look at every (q/4)th word, so
that the whole scan takes time in n log n, however long the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 12
#: Agreeing words in a row, evenly spaced, that make a lag worth a closer look.
_MOST_SIGNS = 4

Run = tuple[int, int, int]


def surviving_segments(codes: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The stretches ``[start, end)`` of at least ``least`` words in which every word comes more than once."""
    place = np.arange(len(codes))
    segment = np.zeros(len(codes), dtype=np.int64)
    while len(place) >= least:
        _, group, count = np.unique(segment * (codes.max() + 1) + codes[place], return_inverse=True, return_counts=True)
        often = count[group] > 1
        stay, seg = place[often], segment[often]
        starts = np.flatnonzero(np.diff(stay, prepend=-2) + np.diff(seg, prepend=-1) != 1)
        lengths = np.diff(starts, append=len(stay))
        long_ = lengths >= least
        if often.all() and long_.all():
            return [(int(stay[s]), int(stay[s]) + int(n)) for s, n in zip(starts, lengths)]
        keep = np.repeat(long_, lengths)
        place, segment = stay[keep], np.repeat(np.arange(len(starts)), lengths)[keep]
    return []


def _stretch(codes: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The widest ``[low, high)`` around ``at`` in which every word equals the one ``lag`` words on."""
    high, step = at + 1, 32
    while high < len(codes) - lag:
        same = codes[high:high + step][:len(codes) - lag - high] == codes[high + lag:high + lag + step]
        if not same.all():
            high += int(same.argmin())
            break
        high, step = high + len(same), 2 * step
    low, step = at, 32
    while low:
        first = max(0, low - step)
        same = (codes[first:low] == codes[first + lag:low + lag])[::-1]
        if not same.all():
            low -= int(same.argmin())
            break
        low, step = first, 2 * step
    return low, high


def _segment_runs(codes: np.ndarray, least: int) -> list[Run]:
    """The runs of one segment, by scanning lags an octave at a time."""
    found: dict[tuple[int, int], int] = {}
    size, first = len(codes), 1
    while first <= size // 2:
        lags = np.arange(first, min(2 * first, size // 2 + 1))
        agreeing = max(first, (least + 1) // 2)  # at least so many words of a run equal the one a period on
        signs = min(_MOST_SIGNS, agreeing)
        step = agreeing // signs
        anchors = np.arange(0, size, step)
        other = anchors + lags[:, None]
        same = (codes[anchors] == codes[np.minimum(other, size - 1)]) & (other < size)
        width = same.shape[1] - signs + 1
        hits = np.logical_and.reduce([same[:, i:width + i] for i in range(signs)]) if width > 0 else same[:, :0]
        row, col = np.nonzero(hits)
        lag, at = lags[row], anchors[col]
        if found and len(at):
            # Inside a run, multiples of its period agree as well and show nothing new.
            start, end, period = np.array(sorted((s, e, p) for (s, e), p in found.items())).T
            for back in (0, 1):
                i = np.maximum(np.searchsorted(start, at, "right") - 1 - back, 0)
                new = ~((start[i] <= at) & (at + lag < end[i]) & (lag % period[i] == 0))
                lag, at = lag[new], at[new]
        seen = (0, 0)
        for q, a in zip(lag.tolist(), at.tolist()):
            if seen[0] == q and a < seen[1]:
                continue
            low, high = _stretch(codes, a, q)
            seen = (q, high)
            if high - low >= max(q, least - q):
                found.setdefault((low, high + q), q)
        first *= 2
    return [(start, end - start, period) for (start, end), period in found.items()]


def runs_of(words: list, least: int = LEAST_WORDS) -> list[Run]:
    """Every run of at least ``least`` words as (start, length, period), by start and then period."""
    if len(words) < least:
        return []
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    if 2 * len(numbers) > 2 * len(words) - least:  # too few words come again
        return []
    return sorted(((start + s, n, p) for start, end in surviving_segments(codes, least)
                   for s, n, p in _segment_runs(codes[start:end], least)), key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[Run]) -> list:
    """The words without the repetitions: of each run only the first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """Of each whole text ``n_words``, ``runs`` (start, length, period; in words, by start and then period) and
    ``collapsed``, the words joined by one space with only the first period of each run.

    Words lie between ASCII white space.  A null, empty or blank text has no words, no runs and an empty ``collapsed``.
    Each row is judged by itself, so repeated rows get equal results and no other column matters."""
    if least < 2:
        raise ValueError("a run has at least two words")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<n_words:long, runs:array<struct<start:long,length:long,period:long>>, collapsed:string>")
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, ends, flat, kept = [], [0], [], []
            for value in texts.cast(pa.binary()):
                words = (value.as_py() or b"").split()
                runs = runs_of(words, least)
                counts.append(len(words))
                flat += runs
                ends.append(len(flat))
                kept.append(b" ".join(collapse(words, runs)))
            columns = np.array(flat, dtype=np.int64).reshape(-1, 3)
            parts = pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(3)], fields=list(run))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return each(F.coalesce(text, F.lit("")))
