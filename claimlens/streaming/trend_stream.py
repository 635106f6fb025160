"""Weekly submission trend kept current from a stream of claims.

Event time is the submission date at 00:00 UTC.  Weeks are tumbling 7-day
windows starting on Tuesday (``startTime`` shifts the epoch-aligned windows
from Thursday to Tuesday) and carry the previous Monday's date, as the batch
trend does.  A watermark of ``lateness`` lets Spark drop rows that are too
late and evict finished weeks from the state store.  Each micro-batch writes
the weeks it updated to a new attempt folder of its batch (a
replayed batch writes a second attempt with the same rows), and the current
table keeps, per week, the row of the latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.signals import utc_date, utc_midnight
from claimlens.operators.trends import AUDIT_SPELLINGS, STANDARD_SPELLINGS
from claimlens.sources.tables import REPORTS

DEFAULT_LATENESS = "1000 days"
TREND_SCHEMA = T.StructType([
    T.StructField("week", T.DateType()), T.StructField("claims", T.LongType()),
    T.StructField("avg_score", T.DoubleType()), T.StructField("total_amount", T.DecimalType(28, 2)),
    T.StructField("audit_count", T.LongType()), T.StructField("standard_count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def weekly_trend_stream(claims: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The streaming aggregation (update mode) over a stream of stored claims."""
    timed = claims.withColumn("event_time", utc_midnight("submission_date"))
    weeks = (timed.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "7 days", startTime="5 days").alias("w"))
             .agg(F.count(F.lit(1)).alias("claims"),
                  F.avg(F.coalesce(F.col("risk_score"), F.lit(0)).cast("double")).alias("avg_score"),
                  F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
                  F.count_if(F.col("triage").isin(AUDIT_SPELLINGS)).alias("audit_count"),
                  F.count_if(F.col("triage").isin(STANDARD_SPELLINGS)).alias("standard_count")))
    return weeks.select(F.date_sub(utc_date(F.col("w.start")), 1).alias("week"), "claims", "avg_score",
                        "total_amount", "audit_count", "standard_count")


def run_weekly_trend_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                            lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None) -> None:
    """Process everything available in ``source_dir`` (Parquet claim files), then stop.
    Running it again resumes from the checkpoint."""
    reader = spark.readStream.schema(REPORTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("errorifexists").parquet(f"{output_dir}/batch={batch_id}/attempt={attempt}"))

    query = (weekly_trend_stream(stream, lateness).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_weekly_trend(spark: SparkSession, output_dir: str) -> DataFrame:
    """The trend table now: per week, the row written by the latest batch."""
    try:
        rows = spark.read.schema(TREND_SCHEMA).parquet(output_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], TREND_SCHEMA).drop("batch_id")
        raise
    latest = rows.groupBy("week").agg(F.max_by(F.struct(*[c for c in TREND_SCHEMA.fieldNames()
                                                          if c not in ("week", "batch_id")]),
                                               F.col("batch_id")).alias("r"))
    return latest.select("week", "r.*")
