"""Replaying failed records from the error ledger.

Unresolved record-level errors are matched to the record now stored at their
position, cleansed and mapped with the *current* mappings, delivered again
and settled in the ledger. Each error gets one label:

* ``resolved``: the record was delivered,
* ``failed``: the record is missing or still cannot be delivered,
* ``skipped``: a source-level error (no record to resend; resuming the
  source recovers it),
* ``already_resolved`` / ``not_found``: for explicitly requested ids that
  are resolved already or unknown.

Two errors that point at one record send it once. A changed identifier is
reported as drift but does not block the replay.

Records go out under their source's parent, as in a migration: a source
without one gets it once a record of it is saved, and every parent's total
grows by the records that the replay saved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.operators import ledger as lg
from recordflow.operators import mapping as mp
from recordflow.operators import progress as pg
from recordflow.operators import records as rc
from recordflow.operators._util import broadcast_if_small
from recordflow.plans import deliver
from recordflow.sources.tables import store

PAIR = ["source_key", "record_offset"]


@dataclass
class ReplayResult:
    labels: DataFrame
    outcomes: DataFrame
    ledger: DataFrame
    summary: DataFrame
    parents: DataFrame
    raised: DataFrame


def run_replay(spark: SparkSession, errors: DataFrame, records: DataFrame, mappings: DataFrame,
               parents: DataFrame, out_dir: str, run_id: int, now=None,
               error_ids: list | None = None, block_size: int = 20,
               send: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> ReplayResult:
    """Replay unresolved errors (or the given ids) and store everything under ``out_dir``.

    Records go to a table sink, or through ``send`` to an external target (see
    :mod:`recordflow.plans.deliver`). ``parents`` of the result is the parent
    table with its new totals, and ``raised`` has a row for each source with a
    saved record: its parent, whether that was ``created``, what was ``added``
    and the new ``results_count``.
    """
    if error_ids is not None:
        wanted = spark.createDataFrame([(i,) for i in error_ids], StructType([errors.schema["id"]]))
        known = errors.join(wanted, "id", "left_semi")
        missing = wanted.join(errors.select("id"), "id", "left_anti").select(
            "id", F.lit(None).cast("string").alias("source_key"),
            F.lit(None).cast("long").alias("record_offset"),
            F.lit("not_found").alias("outcome"), F.lit(None).cast("string").alias("reason"),
            F.lit(False).alias("drift"))
    else:
        known = errors
        missing = None
    open_errors = known.filter(~F.col("resolved"))
    record_level = open_errors.filter(F.col("record_offset").isNotNull())

    pairs = record_level.select(*PAIR).distinct()
    current = rc.current_records(records.join(pairs, PAIR, "left_semi"))
    found = current.select(*PAIR, lg.record_identifier(F.col("attrs")).alias("__now_id"))

    good, refused_mappings = mp.usable_mappings(mappings)
    store(refused_mappings, f"{out_dir}/refused_mappings/run_id={run_id}")
    attached = store(pg.attach_parents(pairs.select("source_key").distinct(), parents),
                     f"{out_dir}/attached/run_id={run_id}")
    clean = rc.sanitize_records(deliver.identify(current))
    flagged = rc.quarantine_reason(clean, good)
    ok = flagged.filter(F.col("reason").isNull()).drop("reason").withColumn("page_no", F.lit(None).cast("long"))
    mapped = mp.map_fields(ok, good, keep=("page_no", "record_identifier"))
    targets = store(mapped.join(broadcast_if_small(attached.select("source_key", "parent_id")),
                                "source_key", "left"), f"{out_dir}/staged/run_id={run_id}")
    if send is None:
        saved = deliver.deliver_to_table(spark, targets, out_dir, run_id, now)
    else:
        saved = deliver.deliver_with_send(targets, send, run_id, now,
                                          answers_path=f"{out_dir}/answers/run_id={run_id}")
    refused = (flagged.filter(F.col("reason").isNotNull())
               .withColumn("page_no", F.lit(None).cast("long"))
               .select(*PAIR, "page_no", "record_identifier", "reason"))
    outcomes = saved.unionByName(deliver.refused_outcomes(refused, run_id, now))
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes/run_id={run_id}")
    stored = spark.read.parquet(f"{out_dir}/outcomes/run_id={run_id}")

    per_pair = stored.select(*PAIR, "saved", lg.failure_reason(F.col("message"), F.col("cause"))
                             .alias("__why"))
    labelled = (record_level.join(per_pair, PAIR, "left").join(found, PAIR, "left")
                .select("id", *PAIR,
                        F.when(F.col("saved"), "resolved").otherwise("failed").alias("outcome"),
                        F.when(F.col("saved").isNull(), F.lit("Record not found at its offset"))
                        .when(~F.col("saved"), F.col("__why")).alias("reason"),
                        (F.col("record_identifier").isNotNull()
                         & ~F.col("record_identifier").eqNullSafe(F.col("__now_id")))
                        .alias("drift")))
    skipped = open_errors.filter(F.col("record_offset").isNull()).select(
        "id", *PAIR, F.lit("skipped").alias("outcome"), F.lit(None).cast("string").alias("reason"),
        F.lit(False).alias("drift"))
    already = known.filter(F.col("resolved")).select(
        "id", *PAIR, F.lit("already_resolved").alias("outcome"),
        F.lit(None).cast("string").alias("reason"), F.lit(False).alias("drift"))
    labels = labelled.unionByName(skipped)
    if error_ids is not None:
        labels = labels.unionByName(already).unionByName(missing)
    labels.write.mode("overwrite").parquet(f"{out_dir}/labels/run_id={run_id}")
    labels = spark.read.parquet(f"{out_dir}/labels/run_id={run_id}")

    # Missing records fail too: give them an outcome so the ledger records why.
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    not_found = labels.filter((F.col("outcome") == "failed") & F.col("reason").startswith(
        "Record not found")).select(
        F.lit(run_id).cast("long").alias("run_id"), *PAIR, F.lit(None).cast("long").alias("page_no"),
        F.lit(False).alias("saved"), F.lit(None).cast("long").alias("target_id"),
        F.lit(None).cast("string").alias("record_identifier"),
        F.lit("Record not found at its offset").alias("message"),
        F.lit(None).cast("string").alias("cause"), stamp.alias("ts"))
    settled = lg.settle_errors(errors, stored.unionByName(not_found))
    settled.write.mode("overwrite").parquet(f"{out_dir}/ledger/run_id={run_id}")

    raised = store(raised_totals(stored, attached), f"{out_dir}/raised/run_id={run_id}")
    totals = store(parents_after(parents, attached, raised), f"{out_dir}/parents/run_id={run_id}")

    # Every unresolved error is matched (no cap), source-level ones included:
    # they are attempted and counted as skipped. The summary only counts the
    # matches, so they are not numbered here.
    summary = lg.replay_summary(open_errors, labels.filter(F.col("outcome").isin(
        "resolved", "failed", "skipped")), block_size)
    return ReplayResult(labels=labels, outcomes=stored,
                        ledger=spark.read.parquet(f"{out_dir}/ledger/run_id={run_id}"),
                        summary=summary, parents=totals, raised=raised)


def raised_totals(outcomes: DataFrame, attached: DataFrame) -> DataFrame:
    """Per source with saved records: its parent, how many were added and the new total."""
    saves = (outcomes.filter("saved").select(*PAIR).distinct().groupBy("source_key")
             .agg(F.count(F.lit(1)).alias("added")))
    return (attached.join(saves, "source_key")
            .select("source_key", "parent_id", "created", "added",
                    (F.col("results_count") + F.col("added")).alias("results_count")))


def parents_after(parents: DataFrame, attached: DataFrame, raised: DataFrame) -> DataFrame:
    """The parent table with raised totals; a parent is created only with a saved record."""
    columns = ["parent_id", "source_key", "label", "status", "results_count"]
    created = (attached.filter("created").join(raised.select("source_key"), "source_key", "left_semi")
               .select(*columns))
    new = raised.select("parent_id", F.col("results_count").alias("__total"))
    return (parents.select(*columns).unionByName(created).join(new, "parent_id", "left")
            .withColumn("status", F.when(F.col("__total").isNotNull(), 2).otherwise(F.col("status"))
                        .cast("int"))
            .withColumn("results_count", F.coalesce("__total", "results_count"))
            .select(*columns))
