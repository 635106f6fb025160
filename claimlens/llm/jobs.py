"""The operators of this subpackage, applied to a folder of tables with production settings.

Every job takes ``(spark, folder)`` and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import html_extract, language, mixing, nearest, packing, periodic, sharding, simhash, toxicity, url_filter, vector_dedup, warc, whitening
from claimlens.llm.support import prepare
from claimlens.llm.url_labels import labelled_urls
from claimlens.session import work_path
from claimlens.sources.tables import table_path

SEQUENCE_TOKENS = 2048
#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


@cache
def _tokenizer_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, each followed by token 0."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = docs.sparkSession.sparkContext.broadcast(_tokenizer_definition(path))
    return packing.pack_documents(docs, lambda: packing.CachedEncoder(definition.value), capacity=SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its ids' checksum."""
    packed = pack_texts(table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id",
                         "offset")


def near_equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards of near-equal bytes, equal texts together where a shard can hold them."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_by_bytes(docs, F.col("size"), F.col("text"), F.col("doc_id"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_texts(docs: DataFrame) -> DataFrame:
    """The words of each document that a mix of one and a half times the corpus takes, slot by slot."""
    return mixing.mix_sources(docs, F.regexp_count("text", F.lit(WORD)), F.col("source"), F.col("doc_id"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mix = mix_texts(table(spark, folder, "documents"))
    return mix.groupBy("source", "row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(folds: int):
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; labels of the held-out fifth are not learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out), toxicity.letter_counts(docs))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = language.identify(F.col("text"), language.language_prototypes(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score")


URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the longest rule that fits or else by the classifier."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    labelled = spark.createDataFrame(labelled_urls(), "url string, blocked int")
    return url_filter.judge(pages, URL_RULES, labelled=labelled).select("page_id", "host", "path", "rule", "verdict", "block_probability")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    text = html_extract.main_text(F.col("html"), html_extract.labeller_for(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return nearest.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with the number and the groups of their near-duplicates under the same label."""
    found = vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), least=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Of each document the number of its periodic runs, the longest one, and checksums of all runs and of the text without
    their repetitions."""
    found = docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("_found")).select("doc_id", "_found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), "_longest.length",
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates on the four leading components, each scaled to unit variance."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(vectors, "embedding", components=4).drop("embedding")


def archived_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Write all pages as WARC archives into a new folder and read them back."""
    archive = archive or work_path(spark, "pages-warc")
    warc.write_archives(table(spark, folder, "pages"), archive, "page_id", "url", "html")
    return warc.read_archives(spark, archive).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
