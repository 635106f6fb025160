"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

import tempfile
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import claimlens
from claimlens.session import ensure_checkpoint_dir


def count_at_or_below(sorted_values: list, value: Column) -> Column:
    """How many of ``sorted_values`` are at most ``value``: a binary search without a join."""
    if not sorted_values:
        return F.lit(0)
    table = F.array(*[F.lit(v) for v in sorted_values])
    steps = [1 << i for i in reversed(range(len(sorted_values).bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda found, step: F.when((found + step <= len(sorted_values)) & (F.get(table, found + step - 1) <= value),
                                   found + step).otherwise(found))


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns: these, each with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    return [next(spare for i in range(len(taken) + 1) if (spare := "_" * i + name).lower() not in taken) for name in names]


def saved(df: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder: computed once, and safe from lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Rows that a Python worker is sent at once: texts can be long, and Spark's default of 10,000 takes much memory.
MOST_ROWS_A_BATCH = 500


def prepare(spark: SparkSession) -> None:
    """Set a session up for operators that run Python in tasks."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    spark.conf.set(setting, min(now, MOST_ROWS_A_BATCH) if now > 0 else MOST_ROWS_A_BATCH)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    """Let Python workers import this package, also where it isn't installed."""
    package = Path(claimlens.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="claimlens-")) / "claimlens.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in package.rglob("*.py"):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
