"""Connected components of a graph of links, without collecting it anywhere.

Each round every node points to its smallest neighbour, pointers are followed to
their roots by doubling, and links are redrawn between roots.  Rounds shrink the
graph at least geometrically in practice; the maps of all rounds are chained at the end,
smallest first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.support import saved


def _roots(pointers: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` to the end; parents are never larger than their nodes."""
    while True:
        target = pointers.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        jumped = saved(pointers.join(target, "parent", "left").select(
            "node", F.coalesce("_next", "parent").alias("parent"), (F.col("_next") < F.col("parent")).alias("_moved")))
        pointers = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return pointers


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of ``links``.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and loops don't matter, and
    rows with a null are ignored.  Nodes without a link to another node are left out."""
    edges = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").dropDuplicates())
    maps = []
    while not edges.isEmpty():
        down = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        ends = edges.select(F.col("a").alias("node"), F.col("a").alias("parent")).dropDuplicates()
        maps.append(_roots(down.unionByName(ends).groupBy("node").agg(F.min("parent").alias("parent"))))
        root = maps[-1]
        edges = saved(
            edges.join(root.select(F.col("node").alias("a"), F.col("parent").alias("ra")), "a")
            .join(root.select(F.col("node").alias("b"), F.col("parent").alias("rb")), "b")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).where("a < b").dropDuplicates())
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def chain(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return earlier.join(later.select(F.col("node").alias("parent"), F.col("component")), "parent", "left").select(
            "node", F.coalesce("component", "parent").alias("component"))

    return reduce(chain, reversed(maps[:-1]), maps[-1].withColumnRenamed("parent", "component"))
