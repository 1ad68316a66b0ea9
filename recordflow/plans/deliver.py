"""Delivering target records to a sink and recording one outcome per record.

Two sinks are supported:

* a **table sink**: records are written as Parquet partitioned by source, in
  one folder per run, keyed by ``(source_key, record_offset)``. A rerun of
  the same run overwrites its folder, so it never writes a record twice. Every written record is saved; records refused before the write
  (nothing mapped, a refused destination) fail with their reason.
* a **send function** for an external target: ``send(pdf) -> pdf`` receives
  a few target records as pandas rows and returns, for each, ``saved``,
  ``target_id``, ``message`` and ``cause``. Batches go out from every executor
  in parallel, and a rejected record never stops the others. Answers are
  written down as they come (:mod:`recordflow.plans.sending`), so nothing that
  was accepted is sent again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators._util import broadcast_if_small
from recordflow.operators.ledger import record_identifier
from recordflow.plans.sending import send_records
from recordflow.schema import TARGET_FIELDS
from recordflow.session import fresh_path

OUTCOME_COLUMNS = ["run_id", "source_key", "record_offset", "page_no", "saved", "target_id",
                   "record_identifier", "message", "cause", "ts"]


def target_id(source_key, record_offset):
    """Stable id of a record in a table sink: a hash of its key."""
    return F.xxhash64(source_key, record_offset)


def with_pages(records: DataFrame, page_size: int, starts: DataFrame | None = None) -> DataFrame:
    """Add ``page_no``: the record's page counted from its source's start offset."""
    if starts is None:
        return records.withColumn(
            "page_no", F.floor(F.col("record_offset") / F.lit(page_size)).cast("long"))
    # ``starts`` holds (source_key, start_offset), one row per source.
    df = records.join(broadcast_if_small(starts), "source_key", "left")
    base = F.coalesce(F.col("start_offset"), F.lit(0))
    return (df.withColumn("page_no", F.floor((F.col("record_offset") - base) / F.lit(page_size))
                          .cast("long"))
            .drop("start_offset"))


def deliver_to_table(spark: SparkSession, targets: DataFrame, out_dir: str, run_id: int,
                     now=None) -> DataFrame:
    """Write ``targets`` (with ``page_no`` and ``record_identifier``) and return outcomes.

    Target rows go to ``out_dir/target/run_id=<run>/source_key=<s>``. The
    write is the commit: it either stores every row or fails, so once it
    returns every target is saved, and the outcomes are stated from
    ``targets`` without reading the written rows back. ``targets`` is read
    twice (sink, outcomes), so it should be a stored table rather than a plan
    that would be computed again.
    """
    path = f"{out_dir}/target/run_id={run_id}"
    fields = [c for c in targets.columns if c not in ("page_no", "record_identifier")]
    # The run's folder is replaced whole: a source that has no targets any more keeps none.
    (targets.select(*fields).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("source_key").parquet(path))
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return (targets
            .select(F.lit(run_id).cast("long").alias("run_id"), "source_key", "record_offset",
                    "page_no", F.lit(True).alias("saved"),
                    target_id(F.col("source_key"), F.col("record_offset")).alias("target_id"),
                    "record_identifier", F.lit(None).cast("string").alias("message"),
                    F.lit(None).cast("string").alias("cause"), stamp.alias("ts")))


def deliver_with_send(targets: DataFrame, send: Callable[[pd.DataFrame], pd.DataFrame],
                      run_id: int, now=None, batch_rows: int = 1,
                      answers_path: str | None = None) -> DataFrame:
    """Send target records through ``send``; exactly one outcome per record.

    ``send`` gets ``batch_rows`` records at a time. A call that raises marks
    just these failed, with the error as cause, and a record that an answer
    leaves out is failed too. Answers are stored under ``answers_path`` (default:
    a fresh folder) as they come; records that they show as saved, from an
    earlier start that was stopped, say, are not sent again.
    """
    fields = ["source_key", "record_offset", *[f for f in TARGET_FIELDS if f in targets.columns]]
    if "parent_id" in targets.columns:
        fields.append("parent_id")
    answers = send_records(targets.select(*fields), send,
                           answers_path or fresh_path(targets.sparkSession, "answers"), batch_rows)

    # Of several answers to one record, a saved one counts, and then the latest.
    key = ["source_key", "record_offset"]
    results = answers.groupBy(*key).agg(
        F.max_by(F.struct("saved", "target_id", "message", "cause", "answered_at"),
                 F.struct("saved", "answered_at", "target_id")).alias("r"))
    stamp = (F.lit(now).cast("timestamp") if now is not None
             else F.coalesce("r.answered_at", F.current_timestamp()))
    answered = F.col("r").isNotNull()
    return (targets.select(*key, "page_no", "record_identifier").join(results, key, "left")
            .select(F.lit(run_id).cast("long").alias("run_id"), *key, "page_no",
                    F.coalesce("r.saved", F.lit(False)).alias("saved"), "r.target_id",
                    "record_identifier",
                    F.when(answered, F.col("r.message")).otherwise("No answer from the target")
                    .alias("message"), "r.cause", stamp.alias("ts")))


def refused_outcomes(refused: DataFrame, run_id: int, now=None) -> DataFrame:
    """Failed outcomes for records refused before delivery (``reason`` column)."""
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return refused.select(
        F.lit(run_id).cast("long").alias("run_id"), "source_key", "record_offset", "page_no",
        F.lit(False).alias("saved"), F.lit(None).cast("long").alias("target_id"),
        "record_identifier", F.lit("Record not deliverable").alias("message"),
        F.col("reason").alias("cause"), stamp.alias("ts"))


def identify(records: DataFrame) -> DataFrame:
    """Add the raw identifier the ledger shows for a record."""
    return records.withColumn("record_identifier", record_identifier(F.col("attrs")))
