"""Near-duplicate embeddings by rotated binary codes.

Unit vectors are rotated at random and kept as one sign per dimension, with the cosine between a vector and its
code as correction factor.  The product of a vector and another's code, divided by that factor, estimates their cosine without bias,
and the factor also says how far off the estimate can be.  Only pairs whose bounds reach the threshold are computed
again in double precision.

Pairs are compared within blocks of bounded size.  Blocks lie around pivots, and two blocks meet only if
they are close enough to share a pair, so one large group spreads over many tasks.  A task returns counts and a
spanning star for each connected set, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.support import saved
from claimlens.llm.vectors import usable

BLOCK_ROWS = 2_048
#: One pivot for so many vectors, up to a bound that keeps the pivots small enough to share.
ROWS_PER_PIVOT, MOST_PIVOTS = 8_192, 1_024


def rotation(dims: int, seed: int = 13) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of rotated unit vectors, and each vector's cosine with its signs."""
    turned = unit @ rotation(unit.shape[1])
    return turned >= 0, np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def bounds(estimate: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest cosine that agree with an estimate (cosine with the code divided by ``factor``)."""
    with_code = (estimate * factor).clip(-1, 1)
    spread = np.sqrt((1 - factor.clip(0, 1) ** 2) * (1 - with_code ** 2))
    return with_code * factor - spread, with_code * factor + spread


def linked(left: np.ndarray, right: np.ndarray, signs: np.ndarray, factor: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of unit vectors have a cosine of at least ``least``; ``signs`` and ``factor`` are those of ``right``."""
    codes = np.where(signs, 1, -1).astype(np.float32) / np.sqrt(left.shape[1])
    estimate = (left @ rotation(left.shape[1])).astype(np.float32) @ codes.T / factor
    _, highest = bounds(estimate, factor)
    row, column = np.nonzero(highest >= least - 1e-5)
    found = np.zeros(estimate.shape, bool)
    for start in range(0, len(row), 1 << 17):
        r, c = row[start:start + (1 << 17)], column[start:start + (1 << 17)]
        found[r, c] = np.einsum("ij,ij->i", left[r], right[c]) >= least
    return found


def stars(pairs: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id with a pair, the smallest id connected with it by ``pairs``."""
    none = np.iinfo(np.int64).max
    a, b = np.where(pairs.any(axis=1), left, none), np.where(pairs.any(axis=0), right, none)
    while True:
        new_b = np.minimum(b, np.where(pairs, a[:, None], none).min(axis=0, initial=none))
        new_a = np.minimum(a, np.where(pairs, new_b, none).min(axis=1, initial=none))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _unit(vectors: pd.Series) -> np.ndarray:
    exact = np.array(vectors.tolist(), dtype=np.float64)
    exact /= np.abs(exact).max(axis=1, keepdims=True)
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def _place(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``distinct`` with codes, the nearest pivot of its group (``cell``) and the ``distance`` from it; and the pivots, which are
    vectors of the group chosen by a hash.  Groups too small to have one are a single cell."""
    group = ["group", "dims"]
    large = distinct.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") > ROWS_PER_PIVOT).drop("n")
    order = F.xxhash64("node")
    chosen = distinct.where(F.pmod(order, F.lit(ROWS_PER_PIVOT)) == 0).join(large, group).orderBy(order, "node").limit(MOST_PIVOTS)
    pivots = {key: _unit(own["vector"]) for key, own in chosen.select(*group, "vector").toPandas().groupby(group)}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, own in batch.groupby("dims"):
                unit = _unit(own["vector"])
                signs, factor = encode(unit)
                cell, distance = np.zeros(len(own), int), np.zeros(len(own))
                for name in own["group"].unique():
                    if (name, dims) in pivots:
                        rows, near = (own["group"] == name).to_numpy(), pivots[name, dims]
                        cell[rows] = (unit[rows] @ near.T).argmax(axis=1)
                        distance[rows] = np.linalg.norm(unit[rows] - near[cell[rows]], axis=1)
                yield own.assign(signs=[s.tobytes() for s in np.packbits(signs, axis=1)], factor=factor, cell=cell, distance=distance)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema)
    placed = distinct.mapInPandas(place, f"{columns}, signs binary, factor double, cell int, distance double")
    listed = pd.DataFrame([(name, dims, cell, row.tolist()) for (name, dims), rows in pivots.items() for cell, row in enumerate(rows)],
                          columns=["group", "dims", "cell", "pivot"])
    kind = distinct.schema["group"].dataType.simpleString()
    return placed, distinct.sparkSession.createDataFrame(listed, f"group {kind}, dims int, cell int, pivot array<double>")


def _block_pairs(cells: DataFrame, pivots: DataFrame, least: float) -> DataFrame:
    """Pairs of blocks of one group that can share a link: by the triangle inequality, their pivots are no farther apart
    than both radii and the distance at which vectors still link."""
    key = ["group", "dims"]
    cells = cells.join(pivots, [*key, "cell"], "left")
    a, b = (cells.select(*key, *[F.col(c).alias(f"{c}_{side}") for c in ("cell", "radius", "parts", "pivot")]) for side in "ab")
    apart = F.sqrt(F.aggregate(F.zip_with("pivot_a", "pivot_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6
    near = a.join(b, key).where(
        (F.col("cell_a") == F.col("cell_b")) | (F.col("cell_a") < F.col("cell_b")) & (apart <= F.col("radius_a") + F.col("radius_b") + reach))
    parts = near.withColumn("part_a", F.explode(F.sequence(F.lit(0), F.col("parts_a") - 1))).withColumn(
        "part_b", F.explode(F.sequence(F.lit(0), F.col("parts_b") - 1)))
    return parts.where("cell_a < cell_b or part_a <= part_b").select(*key, "cell_a", "part_a", "cell_b", "part_b")


def _links(placed: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """``node``, the rows it links with in one pair of blocks, and the smallest node that it is connected with there."""
    blocks = ["group", "dims", "cell_a", "part_a", "cell_b", "part_b"]
    content = ["node", "vector", "copies", "signs", "factor"]

    def side(name: str) -> DataFrame:
        one = pairs.where("cell_a != cell_b or part_a != part_b") if name == "b" else pairs
        own = placed.withColumnsRenamed({"cell": f"cell_{name}", "part": f"part_{name}"})
        return own.join(one, ["group", "dims", f"cell_{name}", f"part_{name}"]).select(*blocks, *content, F.lit(name).alias("side"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["side"] == "a"], rows[rows["side"] == "b"]
        alone = right.empty
        right = left if alone else right
        if left.empty:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        unit, other = _unit(left["vector"]), _unit(right["vector"])
        signs = np.unpackbits(np.frombuffer(b"".join(right["signs"]), np.uint8).reshape(len(right), -1), axis=1, count=other.shape[1])
        pairs = linked(unit, other, signs, right["factor"].to_numpy(), least)
        if alone:
            np.fill_diagonal(pairs, False)
        roots = stars(pairs, left["node"].to_numpy(), right["node"].to_numpy())
        found = [pd.DataFrame({"node": left["node"], "links": pairs @ right["copies"].to_numpy(), "root": roots[0]})]
        if not alone:
            found.append(pd.DataFrame({"node": right["node"], "links": left["copies"].to_numpy() @ pairs, "root": roots[1]}))
        found = pd.concat(found)
        return found[found["links"] > 0]

    return side("a").unionByName(side("b")).groupBy(*blocks).applyInPandas(compare, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           group_col: str = "label") -> DataFrame:
    """``vec_id``, ``n_links`` (other rows of an equal, non-null group with a cosine of at least ``least``) and ``component_id``,
    the smallest id reachable over links, the row's own included.

    Null, zero and non-finite vectors, vectors in a null group and vectors of different lengths have no links.  Equal vectors are
    compared once for all their rows.  Repeated rows come back as often as they are given and link with each
    other; an empty table gives no rows.  Every pair of a group within reach is compared, so work grows with the square of a
    cluster, though no task's share and no output does."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("group"))
    able = usable(F.col("vector")) & F.col("group").isNotNull() & F.col("vec_id").isNotNull()
    distinct = saved(rows.where(able).groupBy("group", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("dims", F.size("vector")))
    placed, pivots = _place(distinct)
    placed = saved(placed)
    cells = saved(placed.groupBy("group", "dims", "cell").agg(
        F.max("distance").alias("radius"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")))
    blocks = placed.join(cells.drop("radius"), ["group", "dims", "cell"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    links = saved(_links(blocks, saved(_block_pairs(cells, pivots, least)), least))
    # A repeated id may stand for several vectors; their links then add up.
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.join(counted, "node", "left").join(groups, "node", "left").select(
        "group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.where(able).join(known, ["group", "vector"]).select("vec_id", "n_links", "component_id").unionByName(
        rows.where(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
