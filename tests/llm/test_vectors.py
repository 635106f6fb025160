import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import jobs, vector_dedup
from claimlens.llm.nearest import Rounded, nearest_neighbours
from claimlens.llm.vector_dedup import bounds, encode, near_duplicate_vectors, rotation


def read(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return [r.vec_id for r in rows], np.array([r.embedding for r in rows], dtype=np.float64), [r.label for r in rows]


def ranked(ids, vectors, query, k):
    scores = [(-float(np.dot(vectors[query], v)), i) for n, (i, v) in enumerate(zip(ids, vectors)) if n != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_nearest_match_all_comparisons(spark, sf_mid):
    ids, vectors, _ = read(spark, sf_mid)
    found = {}
    for r in jobs.nearest_vectors(spark, sf_mid).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == sorted(i for i in ids if i % 20 == 0)
    for query, by_rank in found.items():
        expected = ranked(ids, vectors, ids.index(query), 20)
        assert [by_rank[n + 1][0] for n in range(20)] == [i for i, _ in expected]
        assert [by_rank[n + 1][1] for n in range(20)] == pytest.approx([s for _, s in expected], abs=1e-12)


def test_products_stay_within_their_bounds():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 33)) * 100, rng.normal(size=(70, 33)) * rng.lognormal(size=(70, 1))
    near, off = Rounded(a).products(Rounded(b))
    assert (np.abs(near - a @ b.T) <= off).all() and off.mean() < np.abs(near).mean() / 5


def odd_vectors(spark):
    odd = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [2.0, 0.01], 1), (4, None, 1), (5, [0.0, 0.0], 1), (6, [None, 1.0], 1),
           (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [1.0, 0.0], None), (10, [1.0, 0.0, 0.0], 1), (11, [], 1), (None, [1.0, 0.0], 1),
           (12, [-1.0, 0.0], 1), (13, [1.0, 0.0], 2)]
    return spark.createDataFrame(odd, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("other"))


def test_nearest_of_odd_rows(spark):
    rows = nearest_neighbours(odd_vectors(spark), F.col("vec_id").isin(1, 2, 4, 5, 10), k=3, block_bytes=16).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {1: [3, 2, 9], 2: [3, 1, 9]}
    assert nearest_neighbours(odd_vectors(spark).limit(0), F.col("vec_id") > 0).collect() == []


@pytest.mark.parametrize("small_blocks", [False, True])
def test_links_match_all_comparisons(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 20)
        monkeypatch.setattr(vector_dedup, "ROWS_PER_PIVOT", 60)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(12, size=400)] + rng.normal(size=(400, 24)) * 0.15).astype(np.float32).astype(float)
    vectors[390:] = vectors[:10]  # copies
    labels = rng.integers(3, size=400)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    component = np.arange(400)
    while True:
        lower = np.minimum(component, np.where(close, component, 400).min(axis=1))
        if (lower == component).all():
            break
        component = lower
    table = spark.createDataFrame([(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(vectors, labels))],
                                  "vec_id long, embedding array<float>, label int")
    rows = near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == {
        i: (int(n), int(c)) for i, (n, c) in enumerate(zip(close.sum(axis=1), component))}
    assert 0.1 < (component == np.arange(400)).mean() < 0.9


def test_small_groups_are_compared_within_themselves_only(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_PIVOT", 64)
    compared = []
    pairs = vector_dedup._block_pairs
    monkeypatch.setattr(vector_dedup, "_block_pairs", lambda *args: compared.append(pairs(*args)) or compared[-1])
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist(), i % 50) for i, v in enumerate(rng.normal(size=(2000, 16)))]
    near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert compared[0].count() == 50


def test_the_job_covers_every_vector(spark, sf_small):
    rows = jobs.similar_vectors(spark, sf_small).collect()
    assert len(rows) == spark.read.parquet(f"{sf_small}/embeddings.parquet").count()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_links_of_odd_rows(spark):
    rows = near_duplicate_vectors(odd_vectors(spark)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in rows if r.vec_id in (1, 2, 3, 12, 13)) == [
        (1, 3, 1), (2, 3, 1), (2, 3, 1), (3, 3, 1), (12, 0, 12), (13, 0, 13)]
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in rows if r.vec_id not in (1, 2, 3))
    assert len(rows) == 15 and near_duplicate_vectors(odd_vectors(spark).limit(0)).collect() == []


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(400, 64)) + 0.5
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    signs, factor = encode(unit)
    estimate = (unit @ rotation(64)) @ (np.where(signs, 1, -1) / 8).T / factor
    low, high = bounds(estimate, factor)
    exact = unit @ unit.T
    assert ((low <= exact + 1e-9) & (exact <= high + 1e-9)).all()
    assert abs((estimate - exact).mean()) < 0.005
