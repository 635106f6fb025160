"""Distributed global ranking.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
``with_position`` instead range-partitions on the full (unique) sort key, so
partitions are balanced even when many rows share a score, sorts inside each
partition, numbers rows locally, and adds each partition's offset from a tiny
per-partition count table that is broadcast back.  The numbered rows are
checkpointed once so that the counts and the rows come from the same range
partitioning.  Cost: one range shuffle, one checkpoint write, and one
aggregate over at most ``spark.sql.shuffle.partitions`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.plans.materialize import cut_lineage

_PID, _LOCAL, _N, _OFF = "_rank_pid", "_rank_local", "_rank_n", "_rank_offset"


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position by ``order``; the order must be total (end it with a key)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id = (partition id << 33) + row index in the partition.
    tagged = (
        ranged.withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    # One fixed copy: the counts and the rows must see the same range partitions.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col(_OFF) + F.col(_LOCAL) + 1).cast("long"))
        .drop(_PID, _LOCAL, _OFF)
    )


def top_k_positions(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with their position; Spark plans a
    distributed top-k (TakeOrderedAndProject), so only k rows meet in one task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def with_running_sums(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                      num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sums ``cum_<v>`` of ``values`` within each ``keys`` group by ``order``,
    plus ``_seq``, the 1-based row number in the group (``order`` must be total).

    Rows are range-partitioned on (keys, order), so one large group spans many
    tasks and no task holds more than its slice.  Each task sums its slice with a
    window; a group continuing from earlier slices gets their total as an offset.
    Only the first group of a slice can continue one, so the offset table has at
    most two rows per task (it is broadcast)."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full = [F.col(k) for k in keys] + order
    sums = {f"cum_{v}": v for v in values} | {"_seq": "_one"}
    tagged = cut_lineage(df.withColumn("_one", F.lit(1).cast("long")).repartitionByRange(n, *full).sortWithinPartitions(*full)
                         .withColumn(_PID, F.spark_partition_id()))
    upto = Window.partitionBy(_PID, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.select("*", *[F.sum(v).over(upto).alias(name) for name, v in sums.items()])
    # First and last group of every slice (tiny), then totals of only those groups.
    group = F.struct(*keys) if keys else F.lit(0)
    edges = tagged.groupBy(_PID).agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
    at_edges = tagged.join(F.broadcast(edges), _PID).where((group == F.col("_first")) | (group == F.col("_last")))
    totals = at_edges.groupBy(_PID, *keys, "_first").agg(*[F.sum(v).alias(f"_t{name}") for name, v in sums.items()])
    before = Window.partitionBy(*(keys or [F.lit(1)])).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *keys, "_first", *[F.sum(f"_t{name}").over(before).alias(f"_o{name}") for name in sums])
    offsets = offsets.where(group == F.col("_first")).drop("_first")

    def with_offset(name: str) -> Column:
        known = F.col(name).isNotNull() | F.col(f"_o{name}").isNotNull()
        return F.when(known, F.coalesce(name, F.lit(0)) + F.coalesce(f"_o{name}", F.lit(0)))

    joined = local.join(F.broadcast(offsets), [_PID, *keys], "left")
    return joined.withColumns({name: with_offset(name) for name in sums}).drop(_PID, "_one", *[f"_o{name}" for name in sums])
