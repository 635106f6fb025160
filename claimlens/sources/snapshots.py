"""Writing tables as immutable snapshots.

Stored Parquet tables are never updated in place: every change writes a new
snapshot folder and readers move to it.  A snapshot is written to a fresh
folder and read back with its declared schema, so the result of a job is the
durable copy rather than a lineage back to its sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_snapshot(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` to a new folder (failing if it exists) and return the stored copy."""
    df.write.mode("errorifexists").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_has_rows(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table exists at ``path`` and holds at least one row."""
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except Exception as exc:  # absent folder or a folder without Parquet files
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise
