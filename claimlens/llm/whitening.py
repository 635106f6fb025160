"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the vectors' covariance come from products of the centred vectors with a small block of
directions, summed over the cluster; the covariance itself is never built.  Between products the driver holds one
block, as wide as ``BLOCK`` and as long as a vector.  A Chebyshev polynomial of the covariance, evaluated by its
recurrence with one pass over the vectors for each degree, damps every direction below the block's smallest eigenvalue.
Then the block is made orthonormal (QR) and turned onto eigenvectors (Rayleigh-Ritz), until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.support import saved, spare_names

BLOCK = 32
DEGREE = 12
#: Largest residual of an eigenvector, relative to the largest eigenvalue.
TOLERANCE = 1e-13
_MOST_SWEEPS = 200
#: Scaled entries from here on count as not finite.
_LIMIT = 1 << 31
_ROWS = 4096
_PART_BYTES = 64 << 20


@dataclass
class Whitener:
    """Projects vectors on the leading eigenvectors of the covariance of ``n`` fitted vectors, scaled to unit variance."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    #: Sum of all eigenvalues.
    trace: float
    #: Largest entry of the whitened vectors' covariance minus the identity, as measured.
    identity_error: float = 0.0


def scaled(vector: Column, scale: float = 256) -> Column:
    """Entries as whole numbers, ``floor(scale * entry)``; null for a vector that is null or holds null or non-finite entries."""
    values = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LIMIT))
    return F.when(usable, F.transform(values, lambda c: F.floor(c)))


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """The distinct vectors as blocks of 32-bit numbers, so that every pass reads them quickly."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype("<i4")
            blocks = [flat[i:i + _ROWS * size].tobytes() for i in range(0, len(flat), _ROWS * size)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return saved(vectors.mapInArrow(pack, "block binary"))


def _summed(blocks: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of the numbers that ``measure`` makes of one; Spark adds them up, place by place."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + measure(np.frombuffer(block.as_py(), "<i4").reshape(-1, size).astype(np.int64))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    # Decimals keep sums of whole numbers exact at any size.
    sums = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else "value")
    found = blocks.mapInArrow(each, f"place long, value {kind}").groupBy("place").agg(sums.alias("value")).collect()
    return np.array([float(r.value) if kind == "double" else int(r.value) for r in sorted(found, key=lambda r: r.place)],
                    dtype=object if kind == "long" else float)


def _filtered(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, top: float, edge: float,
              degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: at most 1 on eigenvalues from 0 to ``edge``, growing fast above,
    scaled to 1 at ``top``.  ``image`` is the covariance times ``block``."""
    half = edge / 2
    first = half / (top - half)
    now, ratio = (image - half * block) * (first / half), first
    for _ in range(degree - 1):
        following = 1 / (2 / first - ratio)
        block, now = now, 2 * following / half * (product(now) - half * now) - ratio * following * block
        ratio = following
    return now


def _leading(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their eigenvectors of the symmetric matrix behind ``product``; zeros are left out."""
    width = min(size, max(BLOCK, 2 * count))
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    worst = np.inf
    for _ in range(_MOST_SWEEPS):
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top, some = values[0], values[:count] > 1e-12 * max(values[0], 0)
        if not some.any():
            return values[:0], block[:, :0]
        before, worst = worst, np.linalg.norm(image - block * values, axis=0)[:count][some].max() / top
        if worst <= TOLERANCE or width == size or (worst <= 100 * TOLERANCE and worst > before / 2):  # or as exact as sums get
            return values[:count][some], block[:, :count][:, some]
        edge = values[-1]
        next_ = _filtered(product, block, image, top, edge, DEGREE) if edge > 1e-12 * top else image
        block = np.linalg.qr(next_)[0]
    raise RuntimeError(f"no eigenvectors found within {_MOST_SWEEPS} sweeps; the residual is {worst:.2g}")


def fit_whitener(vectors: DataFrame, vector_col: str, components: int = 4, seed: int = 42) -> Whitener | None:
    """Fit on each distinct vector of ``vector_col`` (whole numbers, see ``scaled``) once; nulls are left out, and so are vectors
    of another length than the commonest (the longest of equally common ones).  None if there is no vector."""
    known = vectors.select(F.col(vector_col).alias("x")).where("size(x) > 0").distinct()
    known = saved(known)
    common = known.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common["size"], common["count"]
    blocks = _packed(known.where(F.size("x") == size), size)
    least_parts = max(vectors.sparkSession.sparkContext.defaultParallelism, 4 * n * size // _PART_BYTES)
    blocks = blocks.coalesce(least_parts)
    sums = _summed(blocks, size, lambda x: x.sum(axis=0), "long")
    mean = np.array([float(s) / n for s in sums])

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return _summed(blocks, size, part, "double").reshape(size, -1) / n

    trace = _summed(blocks, size, lambda x: np.array([((x - mean) ** 2).sum()]), "double")[0] / n
    values, directions = _leading(product, size, components, seed)
    found = Whitener(n, sums, directions, values, trace)
    if len(values):
        axes = directions / np.sqrt(values)

        def spread(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ axes
            return (white.T @ white).ravel()

        covariance = _summed(blocks, size, spread, "double").reshape(len(values), -1) / n
        found.identity_error = float(np.abs(covariance - np.eye(len(values))).max())
    return found


def _deviation(x: np.ndarray, whitener: Whitener) -> list[int | None]:
    """Exact squared distances from the mean times ``n`` squared; None where a long can't hold it."""
    largest = whitener.n * float(np.abs(x).max(initial=0)) + float(max(abs(s) for s in whitener.sums))
    if x.shape[1] * largest ** 2 < 2 ** 62:
        return ((whitener.n * x - whitener.sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((whitener.n * x.astype(object) - whitener.sums) ** 2).sum(axis=1)
    return [int(d) if d < 2 ** 63 else None for d in exact]


def whiten(vectors: DataFrame, vector_col: str, components: int = 4, scale: float = 256, seed: int = 42) -> DataFrame:
    """Each vector's coordinates on the leading components of all distinct vectors, one row for each vector and component.

    Adds ``component`` (from 1, by falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (``n`` squared times the squared
    distance from their mean, exact; null if a long can't hold it), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` to the other columns, and replaces columns of these names.  Vectors count in steps of ``1 / scale``.
    Rows whose vector is null, empty, of an uncommon length or holds null or non-finite entries are left out; repeated rows come back
    as often as given but weigh once.  There are fewer components if the vectors span fewer dimensions, and no
    rows if all are equal or the table is empty."""
    x_, found_, deviation, place, white_ = spare_names(vectors, "_x", "_found", "_deviation", "_place", "_white")
    rows = vectors.withColumn(x_, scaled(F.col(vector_col), scale)).where(F.col(x_).isNotNull())
    fitted = fit_whitener(rows, x_, components, seed)
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    others = [c for c in vectors.columns if c not in added]
    if fitted is None or not len(fitted.eigenvalues):
        return vectors.limit(0).select(*others, *[F.lit(None).cast(kind).alias(name) for name, kind in zip(
            added, ["int", "long", "long", "double", "double", "double"])])
    size = len(fitted.sums)
    mean = np.array([float(s) / fitted.n for s in fitted.sums])
    axes = fitted.directions / np.sqrt(fitted.eigenvalues)

    @F.arrow_udf("struct<deviation:long, white:array<double>>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            white = (x - mean) @ axes
            ends = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            yield pa.StructArray.from_arrays([pa.array(_deviation(x, fitted), pa.int64()), pa.ListArray.from_arrays(
                pa.array(ends), pa.array(white.ravel()))], ["deviation", "white"])

    shares = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.eigenvalues])
    found = rows.where(F.size(x_) == size).withColumn(found_, project(x_))
    return found.select(*others, F.col(found_)["deviation"].alias(deviation), F.posexplode(F.col(found_)["white"]).alias(place, white_)).select(
        *others, (F.col(place) + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col(deviation).alias("deviation"), F.col(white_).alias("whitened"), F.get(shares, F.col(place)).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))
