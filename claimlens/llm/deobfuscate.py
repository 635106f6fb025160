"""Restoring words that were disguised with look-alike characters, separators or repeated letters.

A noisy channel: a writer had a word in mind, and some letters were replaced, repeated or spaced
out.  Every disguised token is a lattice of the letters each character may stand for; Viterbi decoding finds
the path that is likeliest under a letter-trigram language model and the costs of the disguise.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import accumulate

import ahocorasick
import numpy as np

from claimlens.llm.letters import SYMBOLS, symbol

#: The letters that digits and signs may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
#: Natural-log costs: writing a look-alike, writing a letter again, a sign between letters, and adding a look-alike that means nothing.
REPLACED, REPEATED, SEPARATED, ADDED = 0.7, 3.0, 0.5, 14.0
#: Look-alikes that may also stand between letters.
SEPARATORS = frozenset("*|")

#: How much likelier, in natural logs, a word must be without its doubled letters to be taken for disguised.
DOUBTED = 6.0

_ONE = rf"[\w{re.escape(''.join(LOOK_ALIKES))}]"
_SPACED = re.compile(rf"(?<!\S)[^\w\s]*({_ONE}(?:\s+{_ONE}){{2,}})[^\w\s]*(?!\S)")
_EDGES = re.compile(r"^[^\w@$]+|[^\w]+$")
_DISGUISED = re.compile(r"(\w)\1\1|[\W\d_]")
_DOUBLED = re.compile(r"(\w)\1.*(\w)\2")


class LetterModel:
    """Letter trigram log-probabilities from trigram counts, smoothed."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
        self.logs = np.log(table / table.sum(axis=2, keepdims=True)).tolist()

    def decode(self, token: str) -> str:
        """The likeliest word behind a token."""
        paths = {(0, 0): (0.0, None, "")}  # last two symbols -> cost, path before, last letter
        for char in token.lower():
            letters, skip = (char, None) if char.isalpha() else (
                LOOK_ALIKES.get(char, ""), ADDED if char in LOOK_ALIKES and char not in SEPARATORS else SEPARATED)
            price = 0.0 if skip is None else REPLACED
            new = {}
            for (a, b), path in paths.items():
                cost = path[0]
                for letter in letters:
                    c = symbol(letter)
                    total = cost + price - self.logs[a][b][c]
                    if total < new.get((b, c), (np.inf,))[0]:
                        new[b, c] = (total, path, letter)
                    if letter == path[2] and cost + REPEATED < new.get((a, b), (np.inf,))[0]:
                        new[a, b] = (cost + REPEATED, path[1], letter)
                if skip is not None and cost + skip < new.get((a, b), (np.inf,))[0]:
                    new[a, b] = (cost + skip, *path[1:])
            paths = new
        path = min(((p[0] - self.logs[a][b][0], p) for (a, b), p in paths.items()), key=lambda x: x[0])[1]
        letters = []
        while path[1] is not None:
            letters.append(path[2])
            path = path[1]
        return "".join(reversed(letters))

    def cost(self, word: str) -> float:
        """How unlikely a word of letters is, as decoding counts it."""
        symbols = [0, 0, *map(symbol, word), 0]
        return -sum(self.logs[a][b][c] for a, b, c in zip(symbols, symbols[1:], symbols[2:]))

    def undoubled(self, word: str) -> str:
        """A word without the letters that were written twice to disguise it; as it stands if it is likely enough."""
        plain = self.decode(word)
        gain = self.cost(word) - self.cost(plain) - REPEATED * (len(word) - len(plain))
        return plain if gain > DOUBTED else word

    def restore(self, token: str) -> str:
        """A token's word in lower case: as it stands if nothing in it is disguised, without marks around it;
        empty if the token has no letter."""
        core = _EDGES.sub("", token)
        if not _DISGUISED.search(core):
            word = core.lower()
            return self.undoubled(word) if _DOUBLED.search(word) else word
        return self.decode(core) if any(map(str.isalpha, core)) else ""


def spaced_words(text: str) -> list[str]:
    """Runs of three or more single letters or look-alikes with white space between them, without marks around the run."""
    return _SPACED.findall(text)


#: For a first search: capitals as small letters, ASCII look-alikes as a letter, and letters that share a look-alike as one.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" b"lLgG" b"0123456789@$!|+(", b"abcdefghijklmnopqrstuvwxyz" b"iibb" b"oizeasbtbbasiitc")
_WORD_BYTES = frozenset(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")


def _folded(words: Iterable[bytes]) -> str:
    """Words without white space between them, folded for the first search; each byte is a character."""
    return b"".join(words).translate(_FOLDED).decode("latin-1")


class PiecedWords:
    """Finds given words that were written in pieces, such as "stu pid", look-alikes included.

    Pieces that are all ordinary words stay apart: "worth less" isn't "worthless"."""

    def __init__(self, words: Iterable[str], ordinary: Iterable[str]):
        self.ordinary, self.search, patterns = frozenset(ordinary), ahocorasick.Automaton(), defaultdict(list)
        for word in words:
            letters = ("".join([c, *(sign for sign, meant in LOOK_ALIKES.items() if c in meant)]) for c in word)
            pattern = r"\s*".join(f"[{re.escape(each)}]" for each in letters)
            patterns[_folded([word.encode()])].append(rf"(?<!\w){pattern}(?!\w)")
        for key, found in patterns.items():
            self.search.add_word(key, (len(key), tuple(found)))
        self.search.make_automaton()

    def find(self, text: str) -> set[str]:
        """The words found, as written but for the white space; runs of single letters are left to ``spaced_words``."""
        if not len(self.search):
            return set()
        words = text.encode("utf-8", "replace").replace("\u00a0".encode(), b" ").split()
        hits = [(end + 1 - length, end + 1, patterns) for end, (length, patterns) in self.search.iter(_folded(words))]
        if not hits:
            return set()
        # Nearly all hits lie inside a word or across the ends of two; only the others are looked at in the text itself.
        edges, joined = {0, *accumulate(map(len, words))}, b"".join(words)
        likely = {p for start, end, patterns in hits
                  if (start in edges or joined[start - 1] not in _WORD_BYTES) and (end in edges or joined[end] not in _WORD_BYTES)
                  and any(i in edges for i in range(start + 1, end)) for p in patterns}
        found, lower = set(), text.lower() if likely else ""
        for pattern in likely:
            for match in re.finditer(pattern, lower):
                pieces = match[0].split()
                if 1 < len(pieces) < len("".join(pieces)) and not self.ordinary.issuperset(pieces):
                    found.add("".join(pieces))
        return found


@cache
def model_from(counts: bytes) -> LetterModel:
    """One model for all tasks that a Python worker runs."""
    return LetterModel(np.frombuffer(counts, np.int64))
