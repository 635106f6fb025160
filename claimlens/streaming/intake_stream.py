"""Claim intake over the submission feed as a restartable stream.

Which keys are new is decided by a streaming aggregation whose state, one short row for each key, lies in Spark's RocksDB
store; so no batch reads earlier keys again, however late a copy arrives.  The stream carries only keys, arrival times
and file names.  Each micro-batch then reads the forms of its new keys from its own files and runs the batch intake step
with the batch id as its run id; a batch replayed after a failure writes a new attempt whose commit replaces the
earlier one, so its claims are stored once.  Within a batch the earliest arrival wins.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans import intake_job
from claimlens.session import unique_name
from claimlens.sources.snapshots import write_snapshot
from claimlens.sources.tables import SUBMISSIONS
from claimlens.streaming.state import rocksdb_state


def run_intake_stream(spark: SparkSession, feed_dir: str, departments: DataFrame, categories: DataFrame,
                      reports: DataFrame, model: PipelineModel, state_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Process every form available in ``feed_dir``, then stop; rerunning resumes."""
    reader = spark.readStream.schema(SUBMISSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrivals = reader.parquet(feed_dir).select("submission_key", "received_at", F.col("_metadata.file_path").alias("file"),
                                               F.current_timestamp().alias("batch_time"))
    # All rows of a batch have one batch time, also when it is run again: a key is new if it has had no other.
    keys = arrivals.groupBy("submission_key").agg(F.min(F.struct("received_at", "file")).alias("first"),
                                                  F.min("batch_time").alias("since"), F.max("batch_time").alias("until"))

    def step(batch: DataFrame, batch_id: int) -> None:
        run = f"b{batch_id:012d}"
        new = write_snapshot(batch.where("since = until").select("submission_key", "first.*"), f"{state_dir}/new_keys/{unique_name(run)}")
        files = [unquote(r.file) for r in new.select("file").distinct().collect()]
        forms = spark.read.schema(SUBMISSIONS).parquet(*files) if files else spark.createDataFrame([], SUBMISSIONS)
        same = forms.submission_key.eqNullSafe(new.submission_key) & forms.received_at.eqNullSafe(new.received_at)
        intake_job.intake_step(spark, forms.join(new, same, "left_semi"), departments, categories, reports, model, state_dir,
                               run_id=run, all_new=True)

    with rocksdb_state(spark):
        query = (keys.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(step)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_claims(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every claim the stream has stored so far, in the intake report's columns."""
    return intake_job.intake_result(spark, state_dir)
