"""Mixing document sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into blocks
of equal length.  The slots of the mix take the golden-ratio points 0, 1, 2, ... in
[0, 1); a slot belongs to the source into whose part of the cumulative targets its
point falls, so every stretch of the mix, however short, is close to the target
shares.  The k-th slot of a source takes its k-th block; a stream that is used up
starts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.support import count_at_or_below, saved

#: The golden ratio's fractional part as a 32-bit integer (odd, so the points repeat after 2^32 slots).
_GOLDEN, _POINTS = 2_654_435_769, 1 << 32
#: Rows that one window task ranks: larger groups are numbered in pieces of about this size.
PIECE_ROWS = 1 << 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most_repeats: float = 2) -> DataFrame:
    """Add ``target``, the words to take, to ``sizes``, which has one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, get ``weights`` in turn and share ``share`` times all words by
    weight.  No source gives more than ``most_repeats`` times its size; what it can't give goes
    to the others by weight.  The level at which sources are full is found from running sums in
    the order in which they fill up.  (The windows see one row per source.)"""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    weighed = sizes.withColumns({"_weight": weight, "_most": F.col("source_size") * F.lit(float(most_repeats))})
    fills = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    all_ = Window.partitionBy()
    full_before = F.coalesce(F.sum("_most").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("_weight").over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The words per unit of weight if exactly the sources before this one are full.
    level = (F.sum("source_size").over(all_) * F.lit(float(share)) - full_before) / weight_from
    leveled = weighed.withColumn("_level", level)
    first_open = F.first(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level")), ignorenulls=True).over(
        fills.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return leveled.withColumn("_open", first_open).withColumn(
        "target", F.when(F.col("_open").isNull(), F.col("_most")).otherwise(
            F.least(F.col("_most"), F.col("_open") * F.col("_weight")))
    ).drop("_weight", "_most", "_level", "_open")


def _numbered(rows: DataFrame, piece: Column, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Running sums (each row's own value excluded) within ``_s``, ordered by ``piece`` and then ``order``.

    A source's rows are summed piece by piece, so a source with most of the rows spreads over many tasks."""
    pieced = rows.withColumn("_piece", piece)
    before = Window.partitionBy("_s").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = pieced.groupBy("_s", "_piece").agg(*[F.sum(v).alias(f"_sum_{k}") for k, v in sums.items()])
    starts = totals.select("_s", "_piece", *[F.coalesce(F.sum(f"_sum_{k}").over(before), F.lit(0)).alias(f"_from_{k}")
                                             for k in sums])
    inside = Window.partitionBy("_s", "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = pieced.withColumns({k: F.coalesce(F.sum(v).over(inside), F.lit(0)) for k, v in sums.items()})
    joined = local.join(starts, ["_s", "_piece"])
    return joined.withColumns({k: F.col(k) + F.col(f"_from_{k}") for k in sums}).drop(
        "_piece", *[f"_from_{k}" for k in sums])


def mix_sources(docs: DataFrame, size: Column, source: Column, row_id: Column, block_words: int = 1024,
                seed: int = 7, **targets) -> DataFrame:
    """The mix as rows (``position``, ``doc_id``, ``from_word``, ``words``): which words of which document fill each slot.

    ``size`` counts a document's words.  Options of ``source_targets`` may follow.  Each source gives its
    target rounded to whole words; a few of its last slots may stay unused.  Every document has at least one row: one that the mix leaves out, or that
    has no words, has a row with null ``position`` and 0 ``words``.  Rows also carry ``size``, ``source``, ``source_size``,
    ``target`` and ``row``, the document's place in its source's shuffled stream, which tells repeated ids apart.  Null sources
    form one source, null sizes count as 0, and an empty table gives no rows.

    The driver holds one row per source, as any table of target weights does."""
    narrow = saved(docs.select(row_id.alias("doc_id"), source.alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
                   .withColumn("_mixed", F.xxhash64(F.lit(seed), "doc_id")))
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    goals = sorted(source_targets(sizes, **targets).collect(), key=lambda r: (r.source is None, r.source or ""))
    all_words = sum(g.target for g in goals)
    bounds, reached = [], 0.0
    for g in goals:
        reached += g.target
        bounds.append(int(reached / all_words * _POINTS) if all_words else _POINTS)

    def of_source(values: list, kind: str = "long") -> Column:
        return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("_s")) if values else F.lit(None).cast(kind)

    # Schedule: slot -> source, and the slot's rank among those of its source.
    slots = docs.sparkSession.range(max(1, round(all_words / block_words)) if all_words else 0)
    point = (F.col("id") % (_POINTS // 2)) * _GOLDEN % _POINTS
    schedule = saved(_numbered(
        slots.select(F.col("id").alias("position"), count_at_or_below(bounds[:-1], point).alias("_s")),
        F.floor(F.col("position") / PIECE_ROWS), [F.col("position")], {"_block": F.lit(1)}))
    given = {r["_s"]: r["n"] for r in schedule.groupBy("_s").agg(F.count("*").alias("n")).collect()}
    # A source too small to meet any point gets one slot at the end.
    late = [s for s, g in enumerate(goals) if round(g.target) and s not in given]
    if late:
        schedule = schedule.unionByName(docs.sparkSession.range(len(late)).select(
            (F.col("id") + sum(given.values())).alias("position"),
            F.get(F.array(*map(F.lit, late)), F.col("id").cast("int")).alias("_s"), F.lit(0).cast("long").alias("_block")))
    taken = [round(g.target) for g in goals]
    block = [max(1, -(-t // given.get(s, 1))) for s, t in enumerate(taken)]

    # Streams: each document's first word in its source's shuffled stream.
    names = [g.source for g in goals if g.source is not None]
    number = F.when(F.col("source").isNull(), len(names)).otherwise(count_at_or_below(names, F.col("source")) - 1)
    pieces = [max(1, -(-g["_docs"] // PIECE_ROWS)) for g in goals]
    numbered = narrow.withColumn("_s", number.cast("int"))
    stream = _numbered(numbered, F.pmod(F.col("_mixed"), of_source(pieces)), [F.col("_mixed"), F.col("doc_id"), F.col("size")],
                       {"_start": F.col("size"), "row": F.lit(1)})

    # Blocks that a document reaches into, on the stream's first and further rounds.
    length, most = of_source([max(1, g.source_size) for g in goals]), of_source(taken)
    rounds = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((most - 1 - F.col("_start")) / length)).cast("int"))
    laid = (
        stream.withColumns({"source_size": of_source([g.source_size for g in goals]), "target": of_source([g.target for g in goals], "double"),
                            "_length": of_source(block), "_most": most})
        .withColumn("_round", F.explode(rounds))
        .withColumn("_at", F.col("_start") + F.col("_round") * length)
        .withColumn("_end", F.least(F.col("_at") + F.col("size"), F.col("_most")))
    )
    # Documents that reach no block get a block number that no slot has, spread so that they don't meet in one task.
    reached_blocks = F.when(F.col("_end") > F.col("_at"), F.sequence(
        F.expr("_at div _length"), F.expr("(_end - 1) div _length"))).otherwise(F.array(-1 - F.pmod("_mixed", F.lit(1 << 30))))
    parts = laid.withColumn("_block", F.explode(reached_blocks))
    mix = parts.join(schedule, ["_s", "_block"], "left")
    begin = F.greatest(F.col("_at"), F.col("_block") * F.col("_length"))
    words = F.when(F.col("position").isNull(), 0).otherwise(
        F.least(F.col("_end"), (F.col("_block") + 1) * F.col("_length")) - begin)
    return mix.select("position", "doc_id", (begin - F.col("_at")).alias("from_word"), words.cast("long").alias("words"),
                      "size", "source", "source_size", "target", "row")
