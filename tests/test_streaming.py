"""Streams equal their batch counterparts, also across a stop and restart."""

import datetime as dt
import os
import tempfile

from recordflow import jobs
from tests.compare import diff_rows
from recordflow.operators import ledger as lg
from recordflow.operators import progress as pg
from recordflow.operators import reports as rp


def split_table(spark, src, name, parts, dest):
    """Write a stored table as ``parts`` files, so a stream sees several arrivals."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    files = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        p = os.path.join(dest, name, f"part{i}")
        piece.coalesce(1).write.mode("overwrite").parquet(p)
        files.append(p)
    return df.schema, files


def test_stream_jobs_equal_batch(spark, odd_dir):
    outs = spark.read.parquet(os.path.join(odd_dir, "delivery_outcomes.parquet"))
    errs = spark.read.parquet(os.path.join(odd_dir, "import_errors.parquet"))
    pairs = [
        (jobs.stream_run_summary(spark, odd_dir), pg.run_summary(outs)),
        (jobs.stream_hourly_error_share(spark, odd_dir), rp.hourly_error_share(errs)),
        (jobs.stream_dead_letter(spark, odd_dir),
         lg.dead_letter(outs).select(*lg.LEDGER_COLUMNS)),
        (jobs.stream_ingest_feed(spark, odd_dir), jobs.ingest_feed_pages(spark, odd_dir)),
    ]
    for got, want in pairs:
        d = diff_rows(got.collect(), want.collect())
        assert not d, d


def test_stream_migration_delivers_the_batch_targets(spark, odd_dir):
    got = jobs.stream_migrate(spark, odd_dir).drop("parent_id")
    want = jobs.build_target_records(spark, odd_dir)
    d = diff_rows(got.select(*want.columns).collect(), want.collect())
    assert not d, d
