"""Sharding a table into files of near-equal bytes by histogram sort.

Rows are ordered by a key of content hash and id hash, so equal texts lie side by
side.  Candidate boundaries (probes) are refined in rounds: every round counts the
exact bytes and rows below each probe where the data lies, and only these sums
reach the driver.  When each shard boundary is within tolerance, the rows are
exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.support import count_at_or_below, saved, spare_names

ID_BITS = 24
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
PROBES_PER_BOUNDARY = 8
#: Bounds the boundaries that the driver holds, whatever the size of the input.
MOST_PARTS = 16_384


@dataclass
class Boundary:
    """Rows with a key below ``key`` lie before the boundary."""
    key: int
    size: int
    rows: int


def sort_key(group: Column, row_id: Column) -> Column:
    """Equal groups are neighbours; within one, rows are spread by their id."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(group).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(low)))


def _probes(low: int, high: int) -> set[int]:
    """Evenly spaced keys inside an interval, at edges of groups while it spans several."""
    step = (high - low) / (PROBES_PER_BOUNDARY + 1)
    keys = {low + int(step * i) for i in range(1, PROBES_PER_BOUNDARY + 1)} | {(low + high) // 2}
    edges = {(k >> ID_BITS) << ID_BITS for k in keys} | {((high - 1) >> ID_BITS) << ID_BITS}
    inside = {k for k in edges if low < k < high}
    return inside or {k for k in keys if low < k < high}


def find_boundaries(keyed: DataFrame, parts: int, total: int, rows: int, slack: float, whole: float = 0) -> list[Boundary]:
    """The ``parts - 1`` boundaries that cut ``total`` bytes evenly, each at most ``slack`` bytes off
    or, where one key or a group of at most ``whole`` bytes holds more than that, at the nearer side of it.
    ``keyed`` has ``_key`` and ``_size``."""
    targets = [total * i / parts for i in range(1, parts)]
    low = [Boundary(_LOWEST, 0, 0)] * len(targets)
    high = [Boundary(_HIGHEST, total, rows)] * len(targets)

    def nearer(i: int) -> Boundary:
        return min(low[i], high[i], key=lambda b: abs(b.size - targets[i]))

    split: set[int] = set()  # groups that are too large to stay whole

    def stays_whole(i: int) -> bool:
        group = low[i].key >> ID_BITS
        if group != (high[i].key - 1) >> ID_BITS:
            return False
        if high[i].size - low[i].size > whole:
            split.add(group)
        return group not in split

    open_ = [i for i in range(len(targets)) if total]
    while open_:
        probes = sorted(set().union(*(_probes(a, b) for a, b in {(low[i].key, high[i].key) for i in open_})))
        counted = keyed.groupBy(count_at_or_below(probes, F.col("_key")).alias("cell")).agg(
            F.sum("_size").alias("size"), F.count("*").alias("rows"), F.min("_key").alias("first"),
            F.max("_key").alias("last"))
        known, size, seen = [], 0, 0
        for cell in sorted(counted.collect(), key=lambda r: r.cell):
            known.append(Boundary(cell["first"], size, seen))
            size, seen = size + cell["size"], seen + cell["rows"]
            known.append(Boundary(cell["last"] + 1, size, seen))
        for i in open_:
            low[i] = max((b for b in [low[i], *known] if b.size <= targets[i]), key=lambda b: b.key)
            high[i] = min((b for b in [high[i], *known] if b.size > targets[i]), key=lambda b: b.key)
        open_ = [i for i in open_ if abs(nearer(i).size - targets[i]) > slack and high[i].key - low[i].key > 1
                 and not stays_whole(i)]
    return [nearer(i) for i in range(len(targets))]


def shard_by_bytes(docs: DataFrame, size: Column, group: Column, row_id: Column, shards: int = 16,
                   tolerance: float = 0.002, group_tolerance: float = 0.02, part_bytes: int = 64 << 20) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (its row's place in the shard, from 0 without gaps).

    Every shard's sum of ``size`` (at least 1 for each row) is within ``tolerance`` of an equal share, or within
    one row or one set of rows with equal ids where these are larger.  Rows of an equal ``group`` share a shard if the
    group is at most ``group_tolerance`` of a shard, by which shards may then differ; larger groups are split.  Shards are sorted in parts of about ``part_bytes``, so
    no task holds a whole large shard.  Null groups and ids count as values of their own;
    an empty table gives no rows; repeated rows get a slot each.  Columns named ``shard`` and ``slot`` are replaced."""
    size_, key, part_, id_ = helpers = spare_names(docs, "_size", "_key", "_part", "_row_id")
    keyed = docs.withColumns({size_: size, key: sort_key(group, row_id), id_: row_id})
    narrow = saved(keyed.select(F.col(key).alias("_key"), F.col(size_).alias("_size")))
    total, rows = narrow.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    per_shard = max(1, min(round(total / shards / part_bytes), MOST_PARTS // shards))
    cuts = find_boundaries(narrow, shards * per_shard, total, rows, tolerance * total / shards / 2, group_tolerance * total / shards)
    part = count_at_or_below([b.key for b in cuts], F.col(key))
    before = [0, *(b.rows for b in cuts)]
    first_slot = [n - before[i - i % per_shard] for i, n in enumerate(before)]
    order = Window.partitionBy(part_).orderBy(key, id_, size_)
    return (
        keyed.withColumn(part_, part)
        .withColumn("slot", F.row_number().over(order) - 1 + F.get(F.array(*map(F.lit, map(int, first_slot))), F.col(part_)))
        .withColumns({"shard": F.floor(F.col(part_) / per_shard).cast("int"), "slot": F.col("slot").cast("long")})
        .drop(*helpers)
    )
