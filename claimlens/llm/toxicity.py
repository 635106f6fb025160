"""Toxicity of whole texts: disguised words are restored first, then the restored words are scored.

The letter model behind the restoration is counted over the whole corpus.  The scorer is fitted on a bounded sample of
labelled texts: one half of it shows which letter sequences set toxic texts apart, the other half how much
such evidence makes a text toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.deobfuscate import PiecedWords, model_from, spaced_words
from claimlens.llm.letters import GRAMS, count_trigrams
from claimlens.llm.support import saved

#: Lengths of the letter sequences, word ends included.
LENGTHS = (4, 5, 6, 7)
#: A sequence counts as evidence from this many toxic texts on, and from this log-ratio of its rates on.
LEAST_TEXTS, LEAST_WEIGHT = 5, 2.5
#: Words of so many letters are also found in pieces.  A piece is an ordinary word from so many clean texts on.
LEAST_LETTERS, LEAST_CLEAN = 4, 2


def letter_counts(docs: DataFrame, text_col: str = "text") -> bytes:
    """Letter trigram counts over all texts, as 64-bit integers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count_trigrams(text.as_py() for batch in batches for text in batch.column(0))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["gram", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "gram int, n long")
    total = np.zeros(GRAMS, np.int64)
    for row in counted.groupBy("gram").agg(F.sum("n").alias("n")).collect():
        total[row.gram] = row.n
    return total.tobytes()


def marked(word: str) -> str:
    """A word with its ends marked, so that sequences at an end differ from others."""
    return f"<{word}>"


def word_counts(words: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each ``word`` is, its ends marked.  ``words`` has a text's ``toxic`` label and distinct ``words``."""
    return words.select("toxic", F.explode("words").alias("word")).groupBy(F.concat(F.lit("<"), "word", F.lit(">")).alias("word")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def sequence_counts(by_word: DataFrame) -> DataFrame:
    """In how many toxic and clean texts the words with each letter sequence are, from the counts of words.

    The whole word counts as a sequence too.  Counts of a sequence's words add up, so a text with several counts more than once."""
    # From single characters, since finding a place inside a string takes time in its length.
    by_word = by_word.withColumn("chars", F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)))

    def parts(n: int) -> Column:
        cut = F.transform(F.sequence(F.lit(0), F.size("chars") - n), lambda i: F.concat(*[F.get("chars", i + k) for k in range(n)]))
        return F.when(F.size("chars") > n, cut).otherwise(F.array().cast("array<string>"))

    found = F.array_distinct(F.concat(F.array("word"), *map(parts, LENGTHS)))
    return by_word.select("toxic", "clean", F.explode(found).alias("sequence")).groupBy("sequence").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


@dataclass
class ToxicityModel:
    letters: bytes
    weights: dict[str, float]
    #: Words of clean texts that may also be pieces of a weighted word.
    ordinary: frozenset[str] = frozenset()
    #: Intercept, strongest evidence, and the logs of the numbers of distinct tokens with evidence and of all;
    #: but for the intercept they count only in texts with evidence.
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(4))
    most: int = 300_000
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("search", "restore", "pieced")} | {"known": {}}

    @cached_property
    def search(self) -> ahocorasick.Automaton:
        """Finds all weighted sequences of a word in one pass."""
        automaton = ahocorasick.Automaton()
        for sequence, weight in self.weights.items():
            automaton.add_word(sequence, weight)
        automaton.make_automaton()
        return automaton

    @cached_property
    def restore(self) -> Callable[[str], str]:
        return model_from(self.letters).restore

    @cached_property
    def pieced(self) -> PiecedWords:
        return PiecedWords(whole_words(self.weights), self.ordinary)

    def weight(self, token: str) -> float:
        """The evidence in one token, 0 if none."""
        word = self.restore(token)
        return max((weight for _, weight in self.search.iter(marked(word))), default=0.0) if word and self.weights else 0.0

    def evidence(self, text: str | None) -> tuple[float, ...]:
        tokens = distinct_tokens(text) | self.pieced.find(text or "")
        if len(self.known) > self.most:  # frequent tokens are met early and stay
            self.known = dict(islice(self.known.items(), self.most // 2))
        for token in tokens.difference(self.known):
            self.known[token] = self.weight(token)
        found = [w for w in map(self.known.__getitem__, tokens) if w]
        return (1.0, max(found), float(np.log(len(found))), float(np.log(len(tokens)))) if found else (1.0, 0.0, 0.0, 0.0)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        logits = np.array([self.evidence(t) for t in texts]).reshape(-1, 4) @ self.coefficients
        return 1 / (1 + np.exp(-logits.clip(-30, 30)))


def whole_words(sequences: Iterable[str]) -> list[str]:
    """The sequences that are words with both ends, long enough to be looked for in pieces."""
    return [s[1:-1] for s in sequences if s[0] == "<" and s[-1] == ">" and len(s) >= LEAST_LETTERS + 2]


def distinct_tokens(text: str | None) -> set[str]:
    return {*(text or "").split(), *spaced_words(text or "")}


def labelled_sample(docs: DataFrame, labels: DataFrame, most_of_a_label: int) -> DataFrame:
    """``text``, ``toxic`` and ``half`` (0 or 1) of at most so many texts of each label, taken by a hash of their id."""
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", "toxic").where("doc_id is not null")
    chosen = reduce(DataFrame.unionByName, (
        known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most_of_a_label) for label in (0, 1)))
    halved = chosen.dropDuplicates(["doc_id"]).withColumn("half", F.pmod(order, F.lit(2)).cast("int"))
    return docs.select("doc_id", "text").join(F.broadcast(halved), "doc_id").select("text", "toxic", "half")


def fit(docs: DataFrame, labels: DataFrame, letters: bytes, most_of_a_label: int = 3_000) -> ToxicityModel:
    """Learn from texts of ``docs`` with a ``toxic`` label of 0 or 1; at most ``most_of_a_label`` of each are read.

    Without texts of both labels no text has evidence, and every score is that of the label at hand, or 0.5."""
    def restored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_from(letters)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [
                sorted({model.restore(t) for t in distinct_tokens(text)} - {""}) for text in batch["text"]]})

    sample = saved(labelled_sample(docs, labels, most_of_a_label))
    first = sample.where("half = 0")
    texts = {r.toxic: r["count"] for r in first.groupBy("toxic").count().collect()}
    words = first.select("text", "toxic").mapInPandas(restored, "toxic int, words array<string>")
    by_word = saved(word_counts(words))
    counted = sequence_counts(by_word).where(F.col("toxic") >= LEAST_TEXTS).withColumn(
        "weight", F.log((F.col("toxic") + 0.5) / texts.get(1, 1)) - F.log((F.col("clean") + 0.5) / texts.get(0, 1)))
    kept = counted.where(F.col("weight") >= LEAST_WEIGHT).select("sequence", "weight")
    weights = {r.sequence: r.weight for r in kept.collect()} if len(texts) == 2 else {}
    word = F.expr("substring(word, 2, length(word) - 2)")
    pieces = by_word.where(F.col("clean") >= LEAST_CLEAN).select(word.alias("word")).where(
        F.lit(" ".join(whole_words(weights))).contains(F.col("word")))
    model = ToxicityModel(letters, weights, frozenset(r.word for r in pieces.collect()))

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"evidence": [model.evidence(t) for t in batch["text"]], "toxic": batch["toxic"]})

    second = sample.where("half = 1").select("text", "toxic").mapInPandas(
        evidence, "evidence array<double>, toxic int").toPandas()
    model.coefficients = _logistic(np.array(second["evidence"].tolist()).reshape(-1, 4), second["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ beta).clip(-30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
    return beta


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text from 0 to 1; null and empty texts have the score of a text without evidence.

    Each text is judged by itself, so repeated rows get equal scores and no other column matters."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(t.as_py() for t in texts))

    return score(text)
