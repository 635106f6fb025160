"""Letter trigrams of whole texts, counted with numpy.

Letters are folded to lower case, and everything else is symbol 0, a boundary between words.  There are two
alphabets: a small one, in which a to z keep a symbol each and all other letters share the rest, for tables of all
trigrams; and a full one, in which every letter of every script is its own symbol.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import cache

import numpy as np

SYMBOLS = 32
#: Every code point is below it.
ALL_LETTERS = 1 << 21
GRAMS = SYMBOLS ** 3
_LATIN = 26
_SLICE = 1 << 20


def symbol(char: str) -> int:
    """The symbol of one character."""
    low = char.lower()[0]
    if not low.isalpha():
        return 0
    return ord(low) - 96 if "a" <= low <= "z" else _LATIN + 1 + ord(low) % (SYMBOLS - _LATIN - 1)


@cache
def _symbols() -> np.ndarray:
    """The symbol of every code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint16)
    for point in filter(lambda p: chr(p).isalpha(), range(sys.maxunicode + 1)):
        table[point] = symbol(chr(point))
    return table


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, by its own code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in filter(lambda p: chr(p).isalpha(), range(sys.maxunicode + 1)):
        table[point] = ord(chr(point).lower()[0])
    return table


def trigrams(text: str, alphabet: int = SYMBOLS) -> np.ndarray:
    """Ids of all trigrams of a text that hold a letter; runs of other characters count as one boundary.

    An id is a number with three digits to the base ``alphabet``, which is ``SYMBOLS`` or ``ALL_LETTERS``."""
    table, last, found = _symbols() if alphabet == SYMBOLS else _letters(), np.zeros(1, np.int64), []
    for start in range(0, len(text), _SLICE):  # slices bound memory; each goes on from the last two symbols of the one before
        points = np.frombuffer(text[start:start + _SLICE].encode("utf-32-le", "replace"), np.uint32)
        symbols = np.concatenate([last, table[points], [0] if start + _SLICE >= len(text) else []]).astype(np.int64)
        keep = symbols > 0
        keep[1:] |= keep[:-1].copy()
        keep[:len(last)] = True
        symbols = symbols[keep]
        ids = (symbols[:-2] * alphabet + symbols[1:-1]) * alphabet + symbols[2:]
        found.append(ids[ids > 0])
        last = symbols[-2:]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def count_trigrams(texts: Iterable[str | None]) -> np.ndarray:
    """How often each trigram occurs in some texts."""
    total, waiting, held = np.zeros(GRAMS, np.int64), [], 0
    for text in texts:
        if text:
            waiting.append(trigrams(text))
            held += len(waiting[-1])
            if held > _SLICE:
                total += np.bincount(np.concatenate(waiting), minlength=GRAMS)
                waiting, held = [], 0
    return total + np.bincount(np.concatenate(waiting), minlength=GRAMS) if waiting else total
