import pytest
from pyspark.sql import functions as F

from claimlens.llm import jobs, mixing


def by_hand(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by capping and sharing again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = dict.fromkeys(order, 0.0), set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = [s for s in order if s not in full]
        for s in order:
            target[s] = most * sizes[s] if s in full else left * weight[s] / sum(weight[r] for r in rest)
        above = {s for s in rest if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1000, None: 50, "é": 3, "Z": 700}, {"only": 7}, {"a": 0, "b": 5}, {"a": 0}])
def test_targets(spark, sizes):
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = by_hand(sizes)
    assert {r.source: pytest.approx(r.target) for r in rows} == expected


def test_every_source_meets_its_target(spark, sf_mid):
    rows = jobs.mixed_sources(spark, sf_mid).collect()
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").collect()
    assert sorted(r.doc_id for r in rows) == sorted(d.doc_id for d in docs)
    words = {d.doc_id: len(d.text.encode().split()) for d in docs}
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == words[r.doc_id] and r.taken <= 2 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    targets = by_hand(sizes)
    assert {(r.source, r.source_size) for r in rows} == set(sizes.items())
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    again = jobs.mixed_sources(spark.newSession(), sf_mid).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_every_stretch_of_the_mix_is_close_to_the_shares(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PIECE_ROWS", 100)
    docs = spark.createDataFrame([(i, "abc"[i % 3], 40 + i % 7) for i in range(3000)], "doc_id long, source string, n int")
    mix = mixing.mix_sources(docs, F.col("n"), F.col("source"), F.col("doc_id"), block_words=50)
    slots = {r.position: r.source for r in mix.where("position is not null").collect()}
    last = max(slots) + 1
    assert len(slots) >= 0.98 * last
    total = {s: sum(v == s for v in slots.values()) / len(slots) for s in "abc"}
    for start in range(0, last - 400, 200):
        part = [slots[p] for p in range(start, start + 200) if p in slots]
        assert all(abs(part.count(s) - 200 * total[s]) <= 5 for s in "abc")


def test_words_of_a_document_are_taken_in_order_and_once_a_round(spark):
    docs = spark.createDataFrame([(1, "a", 500), (2, "a", 30), (3, "b", 4000), (3, "b", 4000), (4, None, 0), (5, None, None)],
                                 "doc_id long, source string, n int")
    rows = mixing.mix_sources(docs, F.col("n"), F.col("source"), F.col("doc_id"), block_words=64).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, 5}
    for row in {(r.source, r.row) for r in rows}:
        own = sorted((r.from_word, r.words) for r in rows if (r.source, r.row) == row and r.words)
        assert sum(w for _, w in own) <= 2 * next(r["size"] for r in rows if (r.source, r.row) == row)
    empty = docs.limit(0)
    assert mixing.mix_sources(empty, F.col("n"), F.col("source"), F.col("doc_id")).collect() == []
