"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in
one of their halves.  So each half is an index: every fingerprint looks up the small
Hamming ball around each of its halves, and the complete distance decides.  Documents
with an equal fingerprint count as one throughout the search, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.support import saved, spare_names

SEED = 42
HALF = 32
#: One differing bit in a half is enough for up to this many in all.
MOST_BITS = 3
#: The bits set in each byte, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, words: int = 3) -> int:
    """The fingerprint of a text's word shingles (A to Z lower-cased, ASCII white space between words,
    repeats included).  A text with fewer words is one shingle; one without words has fingerprint 0."""
    found = text.encode("utf-8", "replace").lower().split()  # bytes: only ASCII letters and spaces are meant
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    by_place = hashes.view(np.uint8).reshape(-1, 8)
    set_ = np.concatenate([np.bincount(by_place[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * set_ > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint of the whole text as a signed long; a null text counts as empty."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return source.mapInArrow(each, "doc_id long, fingerprint long")


def _halves(print_: Column) -> list[Column]:
    low = (1 << HALF) - 1
    return [print_.bitwiseAND(F.lit(low)), F.shiftrightunsigned(print_, HALF).bitwiseOR(F.lit(1 << HALF))]


def close_pairs(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of the ids in ``prints`` whose distinct fingerprints differ in ``most_bits`` or fewer.

    ``prints`` has ``node`` and ``fingerprint``, each fingerprint once.  Of two halves that differ in one bit, the
    one in which it is set finds the other, so a ball holds the half itself and the half without each of its set bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    low, high = _halves(F.col("fingerprint"))

    def ball(half: Column) -> Column:
        cleared = F.transform(F.sequence(F.lit(0), F.lit(HALF - 1)), lambda i: half.bitwiseAND(
            F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
        return F.array_distinct(F.concat(F.array(half), cleared))

    table = prints.select("node", "fingerprint", F.explode(F.array(low, high)).alias("half"))
    probes = prints.select(F.col("node").alias("other"), F.col("fingerprint").alias("print"),
                           F.explode(F.concat(ball(low), ball(high))).alias("half"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("print"))) <= most_bits
    return table.join(probes, (table.half == probes.half) & near & (F.col("node") != F.col("other"))).select(
        F.col("node").alias("a"), F.col("other").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest id linked with it directly or over others.

    Null and empty texts have fingerprint 0 and link like any other.  Repeated rows come back as often as they
    are given; rows without an id link like any other, and ``component_id`` is null only where no linked row has one; an empty table gives no rows."""
    prints = saved(fingerprints(docs, id_col, text_col, words))
    # Equal fingerprints are one node; links run over documents without an id too.
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = connected_components(close_pairs(distinct.select("fingerprint", F.col("fingerprint").alias("node")), most_bits))
    grouped = distinct.join(links, distinct.fingerprint == links.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def row_key(docs: DataFrame) -> Column:
    """Equal for rows that are equal in every column, and for no others: two 64-bit hashes.  Places count, so that nulls do."""
    values = [part for place, name in enumerate(docs.columns) for part in (F.lit(place), F.col(name))]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("b"), *values).alias("b"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                      most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest id stays, one without an id only
    if no other has one.  Groups are of texts alone, so missing and repeated ids neither link rows nor lose them.
    Of rows equal in every column one stays.  Other columns may have any name; an empty table gives no rows."""
    @F.arrow_udf("long")
    def print_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.fromiter((fingerprint(t.as_py() or "", words) for t in texts), np.uint64, len(texts)).view(np.int64))

    rank = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), row_key(docs).alias("key"))
    prints = docs.select(rank.alias("first"), print_of(F.col(text_col)).alias("fingerprint"))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("first").alias("first")))
    groups = connected_components(close_pairs(distinct.select("fingerprint", F.col("fingerprint").alias("node")), most_bits))
    chosen = distinct.join(groups, distinct.fingerprint == groups.node, "left").groupBy(
        F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first"))
    (key,) = spare_names(docs, "_key")
    chosen = chosen.select(F.col("first.key").alias(key))
    return docs.withColumn(key, row_key(docs)).join(chosen, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
