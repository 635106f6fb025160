"""Claim states kept current from a stream of lifecycle actions.

Repeated action ids are dropped by Spark's own streaming deduplication, whose state lies in its RocksDB store.  Then, per
micro-batch:

* an action ordered (ts, action_id) below the last action applied to its claim in an earlier batch is refused as
  ``stale``;
* the rest are replayed under the lifecycle rules from the claims' current versions.

State lives under ``state_dir``, one folder for each batch: ``claims`` (changed claims with a deletion flag and their last
applied action), ``log`` (every decision, stale ones included) and ``commits``.  Every output goes to a fresh attempt
folder and the commit row is written last; readers use a batch's latest committed attempt, so a replayed batch
supersedes the earlier one and nothing written is ever deleted.

Every ``BATCHES_A_SNAPSHOT``th batch writes all claims changed so far instead of its own changes only.  So a batch reads one
such snapshot and the few batches since, however many there have been.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators import lifecycle as lc
from claimlens.sources.tables import ACTIONS, REPORTS
from claimlens.streaming.state import rocksdb_state

BATCHES_A_SNAPSHOT = 8
_KEY = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("action_id", T.LongType())])
CLAIMS = T.StructType(REPORTS.fields + [T.StructField("_deleted", T.BooleanType()), T.StructField("_last", _KEY)])
LOG = T.StructType([ACTIONS[name] for name in ("action_id", "report_id", "action")] + [
    T.StructField("accepted", T.BooleanType()), T.StructField("refusal", T.StringType()), T.StructField("state_after", T.StringType())])
_COMMITS = "batch long, attempt string, committed_at timestamp"


def _read(spark: SparkSession, paths: list[str], schema: T.StructType | str) -> DataFrame:
    """The Parquet folders among ``paths`` that exist, as one table."""
    found = spark.createDataFrame([], schema)
    for path in paths:
        try:
            found = found.unionByName(spark.read.schema(schema).parquet(path))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return found


def _folder(state_dir: str, name: str, batch: int) -> str:
    return f"{state_dir}/{name}/b{batch:012d}"


def _committed(spark: SparkSession, state_dir: str, batches: range) -> dict[int, str]:
    """The latest committed attempt of each of these batches."""
    commits = _read(spark, [_folder(state_dir, "commits", b) + "/*" for b in batches], _COMMITS)
    latest = commits.groupBy("batch").agg(F.max_by("attempt", "committed_at").alias("attempt"))
    return {r.batch: r.attempt for r in latest.collect()}


def changed_claims(spark: SparkSession, state_dir: str, before: int) -> DataFrame:
    """The latest version of every claim that batches below ``before`` changed."""
    snapshot = max(before - 1, 0) // BATCHES_A_SNAPSHOT * BATCHES_A_SNAPSHOT
    attempts = _committed(spark, state_dir, range(snapshot, before))
    rows = spark.createDataFrame([], CLAIMS).withColumn("_batch", F.lit(0))
    for batch, attempt in attempts.items():
        part = spark.read.schema(CLAIMS).parquet(f"{_folder(state_dir, 'claims', batch)}/{attempt}")
        rows = rows.unionByName(part.withColumn("_batch", F.lit(batch)))
    latest = rows.groupBy("report_id").agg(F.max_by(F.struct(*CLAIMS.fieldNames()), "_batch").alias("r"))
    return latest.select("r.*")


def next_batch(spark: SparkSession, state_dir: str) -> int:
    """One more than the last batch that was committed."""
    commits = _read(spark, [f"{state_dir}/commits/*/*"], _COMMITS)
    return commits.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]


def overlaid(reports: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored claims with their changed versions in place of the stored ones; deleted claims removed."""
    names = REPORTS.fieldNames()
    kept = reports.select(*names).join(changed.select("report_id"), "report_id", "left_anti").select(*names)
    return kept.unionByName(changed.where("not _deleted").select(*names))


def current_claims(spark: SparkSession, reports: DataFrame, state_dir: str) -> DataFrame:
    """The claim table as the stream has left it."""
    return overlaid(reports, changed_claims(spark, state_dir, next_batch(spark, state_dir)))


def lifecycle_step(spark: SparkSession, actions: DataFrame, reports: DataFrame, patches: DataFrame, state_dir: str, batch: int) -> None:
    """Apply one batch of new actions to the claims that earlier batches left."""
    earlier = changed_claims(spark, state_dir, batch)
    keyed = actions.join(earlier.select("report_id", "_last"), "report_id", "left")
    stale = F.coalesce(F.struct("ts", "action_id") < F.col("_last"), F.lit(False))
    fresh = keyed.where(~stale).drop("_last")
    touched = fresh.select("report_id").distinct()
    current = overlaid(reports.join(touched, "report_id", "left_semi"), earlier.join(touched, "report_id", "left_semi"))
    snapshot, decisions = lc.apply_action_log(current, fresh, patches)

    last = decisions.where("accepted").groupBy("report_id").agg(F.max(F.struct("ts", "action_id")).alias("_last"))
    after = snapshot.withColumn("_here", F.lit(True)).select("report_id", "_here", F.struct(*REPORTS.fieldNames()).alias("_after"))
    claims = current.join(last, "report_id").join(after, "report_id", "left").withColumn("_deleted", F.col("_here").isNull())
    changed = claims.select("report_id", *[F.when(F.col("_deleted"), F.col(c)).otherwise(F.col("_after")[c]).alias(c)
                                           for c in REPORTS.fieldNames() if c != "report_id"], "_deleted", "_last")
    if batch % BATCHES_A_SNAPSHOT == 0:
        changed = earlier.join(last, "report_id", "left_anti").select(*CLAIMS.fieldNames()).unionByName(changed)

    attempt = uuid.uuid4().hex
    changed.write.mode("errorifexists").parquet(f"{_folder(state_dir, 'claims', batch)}/{attempt}")
    refused = keyed.where(stale).select("action_id", "report_id", "action", F.lit(False).alias("accepted"), F.lit("stale").alias("refusal"),
                                        F.lit(None).cast("string").alias("state_after"))
    decisions.select(*lc.REPLAY_COLUMNS).unionByName(refused).write.mode("errorifexists").parquet(
        f"{_folder(state_dir, 'log', batch)}/{attempt}")
    commit = spark.range(1).select(F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt"),
                                   F.current_timestamp().alias("committed_at"))
    commit.write.mode("errorifexists").parquet(f"{_folder(state_dir, 'commits', batch)}/{attempt}")


def run_lifecycle_stream(spark: SparkSession, actions_dir: str, reports: DataFrame, patches: DataFrame,
                         state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Process every action available in ``actions_dir``, then stop; rerunning resumes."""
    reader = spark.readStream.schema(ACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(actions_dir).dropDuplicates(["action_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            lifecycle_step(spark, cached, reports, patches, state_dir, batch_id)
        finally:
            cached.unpersist()

    with rocksdb_state(spark):
        query = (stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def decision_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every decision of every batch."""
    commits = _read(spark, [f"{state_dir}/commits/*/*"], _COMMITS)
    latest = commits.groupBy("batch").agg(F.max_by("attempt", "committed_at").alias("_attempt"))
    rows = spark.read.schema(LOG).parquet(f"{state_dir}/log/*/*")
    attempt = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return rows.select("*", attempt.alias("_attempt")).join(latest, "_attempt", "left_semi").drop("_attempt")
