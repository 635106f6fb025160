"""A corpus pipeline: from raw documents to packed training sequences.

``run`` applies ``STAGES`` in order.  Every stage is a function of ``(spark, docs, folder)``, reads what its predecessor
wrote, and, but for the last, returns the columns of ``docs``; ``folder`` holds the tables that a stage learns from.
Columns besides ``doc_id``, ``text``, ``lang`` and ``source`` may have any name and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import jobs, language, simhash, toxicity
from claimlens.llm.support import prepare, spare_names
from claimlens.session import work_path
from claimlens.sources.snapshots import write_snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = toxicity.fit(docs, jobs.table(spark, folder, "labels"), toxicity.letter_counts(docs))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


#: A label gives way to another language whose profile is nearer by this cosine.
SURE_LEAD = 0.3


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language, and set the language of the others where it is missing or plainly wrong.

    If no document is labelled there are no languages to tell apart: only documents without a letter are dropped."""
    prepare(spark)
    prototypes = language.language_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    (name,) = spare_names(docs, "_found")
    found = F.col(name)
    known = docs.withColumn(name, language.identify(F.col("text"), prototypes)).where(found["lang"] != language.UNKNOWN)
    correct = F.when(F.col("lang").isNull() | (found["lead"] >= SURE_LEAD), found["lang"]).otherwise(F.col("lang"))
    return known.withColumn("lang", correct).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id if any has one."""
    prepare(spark)
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources have their target weights: a document comes once for
    every time that the mix begins to read it, so at most twice.  Ids may be missing or repeated."""
    key, times, time = spare_names(docs, "_key", "_times", "_time")
    keyed = docs.withColumn(key, simhash.row_key(docs))
    mix = jobs.mix_texts(keyed.withColumn("doc_id", F.col(key))).where("words > 0 and from_word = 0")
    # Equal rows have one key, and the times of all of them.
    starts = mix.groupBy(F.col("doc_id").alias(key)).agg(F.count("*").cast("int").alias(times))
    each = F.explode(F.sequence(F.lit(1), F.col(times)))
    return keyed.join(starts, key).dropDuplicates([key]).withColumn(time, each).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2048, as pieces of documents with their place in a sequence."""
    prepare(spark)
    return jobs.pack_texts(docs).withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_snapshot(stage(spark, docs, folder), work_path(spark, name))
    return STAGES[-1][1](spark, docs, folder)
