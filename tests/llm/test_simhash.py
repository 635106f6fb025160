import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from claimlens.llm import jobs
from claimlens.llm.components import connected_components
from claimlens.llm.simhash import close_pairs, fingerprint, near_duplicates


def components_by_hand(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    table = {c: c + 32 for c in range(65, 91)}
    words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate(table)) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "one", "Two words", "a b c d e f g", "É x ÀB\tc\x0bd  e\x1cf g", "w " * 50 + "ende"])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_pairs_match_all_comparisons(spark):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(120):
        base = rng.getrandbits(64)
        prints.add(base)
        for _ in range(4):
            prints.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}))
    prints = list(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    table = spark.createDataFrame(signed, "node long, fingerprint long")
    for bits in (0, 2, 3):
        found = {tuple(sorted((r.a, r.b))) for r in close_pairs(table, bits).collect()}
        assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                         if (prints[i] ^ prints[j]).bit_count() <= bits}


@pytest.mark.parametrize("seed", range(3))
def test_components(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(400, 460)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in rows} == components_by_hand(linked, links)


def test_every_document_of_the_table(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").collect()
    prints = {d.doc_id: fingerprint(d.text) for d in docs}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = components_by_hand(prints, links)
    rows = jobs.similar_documents(spark, sf_mid).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        d: (f"{prints[d]:016x}", expected[d]) for d in prints}


def test_odd_rows(spark):
    odd = [(5, None), (5, None), (3, ""), (9, "x" * 200_000), (None, "a b c"), (7, " \n"), (8, "a b c")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").withColumn("fingerprint", F.lit("other"))
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, 8), (3, 3), (5, 3), (5, 3), (7, 3), (8, 8), (9, 9)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_links_run_over_documents_without_an_id(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    rows = [(None if rng.random() < 0.4 else i, t) for i, t in enumerate(texts)]
    prints = [fingerprint(t) for _, t in rows]
    groups = components_by_hand(range(len(rows)), [(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows))
                                                   if (prints[a] ^ prints[b]).bit_count() <= 3])
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[groups[i]] = min(doc_id, smallest.get(groups[i], doc_id))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == sorted(
        (rows[i][0] or -1, smallest.get(groups[i]) or -1) for i in range(len(rows)))
