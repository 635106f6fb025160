"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds (multiplies) its letters' vectors, each
permuted (rotated) by its place; a text's vector bundles (adds) those of its trigrams; a language's prototype
bundles its texts.  A text has the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.letters import ALL_LETTERS, trigrams

DIMENSIONS = 512
UNKNOWN = "und"
_TOGETHER = 64
_ROWS = 4_096


@lru_cache(maxsize=100_000)
def letter_vector(letter: int, seed: int = 11) -> np.ndarray:
    """The random vector of one letter, by its code point; 0 is the boundary between words."""
    return np.random.default_rng((seed, letter)).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The vector of each trigram of the full alphabet."""
    places = np.stack([grams // ALL_LETTERS ** 2, grams // ALL_LETTERS % ALL_LETTERS, grams % ALL_LETTERS])
    used, index = np.unique(places, return_inverse=True)
    letters = np.array([letter_vector(int(letter)) for letter in used]).reshape(-1, DIMENSIONS)
    first, second, third = index.reshape(places.shape)
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def text_vectors(texts: pa.Array) -> np.ndarray:
    """One vector per text; all zero for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(texts), _TOGETHER):
        counted = [np.unique(trigrams(t.as_py() or "", ALL_LETTERS), return_counts=True) for t in texts[start:start + _TOGETHER]]
        used = np.unique(np.concatenate([grams for grams, _ in counted]))
        table = np.zeros((len(counted), len(used)), np.float32)
        for row, (grams, counts) in zip(table, counted):
            row[np.searchsorted(used, grams)] = counts
        out[start:start + len(counted)] = table @ gram_vectors(used).astype(np.float32)
    return out


def language_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The unit prototype of each non-null language, from all texts of ``docs``.

    Tasks add up vectors, so what is shuffled depends on the number of tasks and languages, not on the texts."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            for lang in batch.column(0).unique():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang))
                found = np.concatenate([trigrams(text.as_py(), ALL_LETTERS) for text in own])
                grams, counts = np.unique(found, return_counts=True)
                for start in range(0, len(grams), _ROWS):
                    sums[lang.as_py()] += counts[start:start + _ROWS].astype(float) @ gram_vectors(grams[start:start + _ROWS])
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)],
                                             ["lang", "place", "value"])

    sums = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
            .mapInArrow(bundle, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value")))
    found = defaultdict(lambda: np.zeros(DIMENSIONS))
    for row in sums.collect():
        found[row.lang][row.place] = row.value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang``, ``score``, the cosine with its prototype from 0 to 1, and ``lead``, how much nearer that one is
    than the next.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if there are no prototypes;
    of equally near languages the first by name wins."""
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    table = np.array(list(prototypes.values()), dtype=np.float32).reshape(-1, DIMENSIONS).T

    @F.arrow_udf("lang string, score double, lead double")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            vectors = text_vectors(texts)
            length = np.linalg.norm(vectors, axis=1)
            cosines = np.column_stack([vectors @ table / np.maximum(length, 1e-9)[:, None], np.full(len(texts), -2.0)])
            best = np.where(length > 0, cosines.argmax(axis=1), len(names) - 1)
            score = cosines[np.arange(len(best)), best].clip(0, 1).astype(float)
            ranked = np.sort(cosines, axis=1)  # the last column, far from everything, comes second if there is one language
            lead = np.where(length > 0, ranked[:, -1] - ranked[:, -2:][:, 0], 0).astype(float)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(lead)], ["lang", "score", "lead"])

    return nearest(text)
