import zlib

import pytest
from pyspark.sql import functions as F

from claimlens.llm import jobs
from claimlens.llm.support import count_at_or_below
from claimlens.llm.sharding import shard_by_bytes


def sharded(docs, **options):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    rows = shard_by_bytes(docs, size, F.col("text"), F.col("doc_id"), **options).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return rows, {s: sum(len((r.text or "").encode()) + 1 for r in own) for s, own in by_shard.items()}


@pytest.mark.parametrize("part_bytes", [1 << 30, 700])
def test_shards_are_even_and_keep_equal_texts_together(spark, part_bytes):
    texts = [f"text {i % 700} " * (i % 700 % 13) for i in range(2000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    rows, sizes = sharded(docs, shards=4, tolerance=0.02, part_bytes=part_bytes)
    assert sorted(r.doc_id for r in rows) == list(range(2000))
    share = sum(sizes.values()) / 4
    assert all(abs(s - share) <= 0.04 * share + 100 for s in sizes.values())
    shards, total = {}, {}
    for r in rows:
        shards.setdefault(r.text, set()).add(r.shard)
        total[r.text] = total.get(r.text, 0) + len(r.text) + 1
    small = [t for t in total if total[t] <= 0.02 * share]
    assert len(small) > 600 and all(len(shards[t]) == 1 for t in small)


def test_a_group_larger_than_a_shard_is_split(spark):
    docs = spark.createDataFrame([(i, "copy" if i % 3 else f"own {i}") for i in range(3000)], "doc_id long, text string")
    rows, sizes = sharded(docs, shards=8)
    share = sum(sizes.values()) / 8
    assert len(sizes) == 8 and all(abs(s - share) < 0.01 * share for s in sizes.values())


def test_odd_rows(spark):
    odd = [(None, None), (1, None), (1, ""), (1, ""), (2, "x" * 100_000), (2, "é")]
    rows, _ = sharded(spark.createDataFrame(odd, "doc_id long, text string"))
    assert len(rows) == len(odd)
    assert sharded(spark.createDataFrame([], "doc_id long, text string"))[0] == []


def test_the_job_reports_every_document(spark, sf_small):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = jobs.near_equal_shards(spark, sf_small).collect()
    assert len(rows) == len(docs) and {r.shard for r in rows} == set(range(16))
    for r in rows:
        text = docs[r.doc_id].text.encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)


def test_binary_search(spark):
    values = [-5, 0, 0, 3, 9]
    rows = spark.range(-7, 12).select("id", count_at_or_below(values, F.col("id")).alias("n")).collect()
    assert all(r.n == sum(v <= r.id for v in values) for r in rows)
