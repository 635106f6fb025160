"""Streams equal their batch jobs, across several micro-batches and a restart."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.operators import trends
from claimlens.plans import intake_job
from claimlens.sources.tables import REPORTS, SUBMISSIONS, Tables
from claimlens.streaming import intake_stream, trend_stream
from tests.test_intake import _ZeroModel


def _split(df, key, parts, folder):
    """Write ``df`` as ``parts`` Parquet files, in ``key`` order, into ``folder``; return the file paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key, *df.columns[:1])))
    paths = []
    for p in range(1, parts + 1):
        out = os.path.join(folder, f"staging-{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        paths.append([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")][0])
    return paths


def _publish(path, feed, n):
    os.link(path, os.path.join(feed, f"part-{n:03d}.parquet"))


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_trend_stream_equals_batch_after_restart(spark, sf_small):
    t = Tables(spark, sf_small)
    work = tempfile.mkdtemp(prefix="trend-stream-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    files = _split(t.reports, "submission_date", 3, work)
    _publish(files[0], feed, 0)
    _publish(files[1], feed, 1)
    trend_stream.run_weekly_trend_stream(spark, feed, f"{work}/ckpt", f"{work}/out", files_per_batch=1)
    _publish(files[2], feed, 2)
    trend_stream.run_weekly_trend_stream(spark, feed, f"{work}/ckpt", f"{work}/out", files_per_batch=1)
    trend_stream.run_weekly_trend_stream(spark, feed, f"{work}/ckpt", f"{work}/out", files_per_batch=1)
    got = trend_stream.current_weekly_trend(spark, f"{work}/out")
    want = trends.weekly_aggregates(spark.read.schema(REPORTS).parquet(feed))
    cols = ["week", "claims", "total_amount", "audit_count", "standard_count"]
    assert _rows(got, cols) == _rows(want, cols)


def test_intake_stream_equals_batch_intake(spark, sf_small):
    t = Tables(spark, sf_small)
    work = tempfile.mkdtemp(prefix="intake-stream-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    files = _split(t.submissions, "received_at", 2, work)
    for n, f in enumerate(files):
        _publish(f, feed, n)
    intake_stream.run_intake_stream(spark, feed, t.departments, t.categories, t.reports, _ZeroModel(),
                                    f"{work}/state", f"{work}/ckpt", files_per_batch=1)
    intake_stream.run_intake_stream(spark, feed, t.departments, t.categories, t.reports, _ZeroModel(),
                                    f"{work}/state", f"{work}/ckpt", files_per_batch=1)
    streamed = intake_stream.stored_claims(spark, f"{work}/state")
    run = intake_job.intake_step(spark, spark.read.schema(SUBMISSIONS).parquet(feed), t.departments, t.categories,
                                 t.reports, _ZeroModel(), f"{work}/batch")
    batch = intake_job.intake_result(spark, f"{work}/batch", run)
    cols = [c for c in intake_job.INTAKE_OUTPUT if c != "report_id"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    ids = [r.report_id for r in streamed.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > t.reports.agg(F.max("report_id")).first()[0]
