"""Allowing and blocking URLs by rules, and by a learned classifier where no rule applies.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted on
a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.support import spare_names

BUCKETS = 1 << 16
LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the URL's path starts with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z lower-cased, and the path without query and fragment; both empty without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def buckets(host: str, path: str) -> list[int]:
    """Hash buckets of all n-grams of host and path; the two don't share n-grams."""
    found = []
    for place, part in enumerate((host, path)):
        marked = f"^{part}$".encode("utf-8", "replace")
        found += [crc32(marked[i:i + n], place) % BUCKETS for n in LENGTHS for i in range(len(marked) - n + 1)]
    return found


def fit(labelled: pd.DataFrame, rounds: int = 200, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Weights of all buckets, then the intercept, from columns ``host``, ``path`` and ``blocked`` (0 or 1).

    Full-batch AdaGrad on the mean loss; each URL's n-grams weigh 1 together.  Without rows all weights are 0."""
    weights = np.zeros(BUCKETS + 1)
    if labelled.empty:
        return weights
    grams = [buckets(h, p) for h, p in zip(labelled["host"], labelled["path"])]
    length = np.array([len(g) for g in grams])
    row, place = np.repeat(np.arange(len(grams)), length), np.concatenate([np.array(g, int) for g in grams])
    share = np.repeat(1 / np.sqrt(np.maximum(length, 1)), length)
    truth, seen = labelled["blocked"].to_numpy(float), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        logits = np.bincount(row, weights[place] * share, len(grams)) + weights[-1]
        off = (1 / (1 + np.exp(-logits.clip(-30, 30))) - truth) / len(grams)
        slope = np.append(np.bincount(place, off[row] * share, BUCKETS), off.sum()) + decay * np.append(weights[:-1], 0) / len(grams)
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def block_probability(host: Column, path: Column, weights: np.ndarray) -> Column:
    """The classifier's probability that a URL should be blocked."""
    @F.pandas_udf("double")
    def probability(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            logits = np.array([weights[g].sum() / np.sqrt(len(g)) if (g := buckets(h, p)) else 0.0 for h, p in zip(hosts, paths)])
            yield pd.Series(1 / (1 + np.exp(-(logits + weights[-1]).clip(-30, 30))))

    return probability(host, path)


def judge(pages: DataFrame, rules: list[Rule], url_col: str = "url", labelled: DataFrame | None = None,
          most_labelled: int = 10_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_probability`` to ``pages``.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1); at most ``most_labelled`` of its different rows, chosen by a hash, are
    learned from.  Without it the classifier learns from the URLs in ``pages`` that rules decide, and so carries the rules'
    intent over to hosts that they don't name.  Null URLs and URLs without ``://`` have an empty host and path and are judged by
    the classifier.  Columns of these names in ``pages`` are replaced."""
    host, path = host_and_path(F.col(url_col))
    (match,) = spare_names(pages, "_match")
    parsed = pages.withColumns({"host": host, "path": path}).withColumn(
        match, matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        examples = parsed.where(F.col(match).isNotNull()).select("host", "path", (F.col(match)["verdict"] == "block").cast("int").alias("blocked"))
    else:
        host, path = host_and_path(F.col("url"))
        examples = labelled.where("blocked in (0, 1)").select(host.alias("host"), path.alias("path"), "blocked")
    sample = examples.distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(most_labelled)
    weights = fit(sample.toPandas())
    learned = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return parsed.withColumn("block_probability", block_probability(F.col("host"), F.col("path"), weights)).withColumns(
        {"rule": F.col(match)["rule"], "verdict": F.coalesce(F.col(match)["verdict"], learned)}).drop(match)
