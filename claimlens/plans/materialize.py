"""Cutting lineage safely.

``cut_lineage`` computes rows once and keeps them in the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so later branches of a plan read
one fixed copy of the rows (for example the same range partition ids) and a lost
executor does not force a recompute from the sources.  Spark deletes the copy
when nothing refers to it any more, given
``spark.cleaner.referenceTracking.cleanCheckpoints``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.session import ensure_checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
