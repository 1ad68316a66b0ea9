"""The migration: resume, cleanse, map and deliver records, then book-keep.

One run is one lazy plan that ends in stored tables under ``out_dir``:

* ``target/run_id=R/source_key=S``: the delivered target records,
* ``outcomes/run_id=R``: one outcome per attempted record,
* ``ledger/run_id=R/day=D``: one unresolved error per failed outcome,
* ``checkpoints``: the checkpoint table with this run's advanced rows,
* ``parents``: the parent table with created parents and updated totals.

Every folder is scoped to the run and overwritten as a whole, so a run that
is stopped and started again with the same ``run_id`` recomputes the same
rows from the same starting checkpoints and writes no record twice. The next
run starts from the advanced checkpoints and so never re-sends a delivered
record.

Only the small tables (mappings, catalog, checkpoints, parents) are
broadcast, after a size check; the records themselves are shuffled once,
by their own key, to pick the current fetch of each record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import mapping as mp
from recordflow.operators import progress as pg
from recordflow.operators import records as rc
from recordflow.operators._util import broadcast_if_small
from recordflow.operators.ledger import dead_letter
from recordflow.operators.reports import utc_day
from recordflow.plans import deliver
from recordflow.schema import TARGET_FIELDS
from recordflow.sources.tables import store


@dataclass
class MigrationResult:
    targets: DataFrame
    outcomes: DataFrame
    ledger: DataFrame
    checkpoints: DataFrame
    parents: DataFrame


def migratable(catalog: DataFrame, mappings: DataFrame) -> DataFrame:
    """Sources the migration may run: listed in the catalog and mapped."""
    mapped = mappings.select("source_key").distinct()
    return catalog.select("source_key").distinct().join(mapped, "source_key", "left_semi")


def _plan(records: DataFrame, mappings: DataFrame, checkpoints: DataFrame, attached: DataFrame,
          catalog: DataFrame, page_size: int, source_ends: DataFrame):
    rules = broadcast_if_small(mp.mapping_rules(mappings))
    allowed = broadcast_if_small(migratable(catalog, mappings))
    starts = broadcast_if_small(pg.latest_checkpoints(checkpoints).select(
        "source_key", F.col("last_offset").alias("start_offset")))
    # Only sources the run may touch, and only offsets at or past their
    # checkpoint, reach the dedupe shuffle.
    resumed = (records.join(allowed, "source_key", "left_semi")
               .join(starts, "source_key", "left")
               .filter(F.col("record_offset") >= F.coalesce(F.col("start_offset"), F.lit(0)))
               .drop("start_offset"))
    todo = deliver.with_pages(deliver.identify(rc.current_records(resumed)), page_size, starts)
    clean = rc.sanitize_records(todo)
    mapped = mp.map_contactable(clean, rules, keep=("page_no", "record_identifier"))
    targets = mapped.join(attached.select("source_key", "parent_id"), "source_key", "left")
    # Where each source's read ends: past every record the run took up,
    # delivered or not. ``source_ends`` (the end of every source's records)
    # gives it without another pass over the records.
    ends = (source_ends.join(allowed, "source_key", "left_semi")
            .join(starts, "source_key", "left")
            .filter(F.col("__end") > F.coalesce(F.col("start_offset"), F.lit(0)))
            .select("source_key", "__end"))
    return targets, starts, ends


def run_migration(spark: SparkSession, records: DataFrame, mappings: DataFrame,
                  checkpoints: DataFrame, parents: DataFrame, catalog: DataFrame,
                  out_dir: str, run_id: int, now=None, page_size: int = 50,
                  send: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  sources: list[str] | None = None,
                  failed_sources: DataFrame | None = None) -> MigrationResult:
    """Run one migration and store everything it produces under ``out_dir``.

    ``sources`` limits the run to some sources. ``failed_sources``
    (``source_key``, ``message``) are those whose feed could not be read: each
    ends ``failed`` where it stood, with a ledger row without offset, while
    the others go on. Mappings to a field that the target lacks are left out
    and stored in ``refused_mappings``. With ``send``, a run that is started again,
    wherever it was stopped, sends only what the target hasn't accepted.
    """
    mappings, refused = mp.usable_mappings(mappings)
    store(refused, f"{out_dir}/refused_mappings/run_id={run_id}")
    if sources is not None:
        catalog = catalog.filter(F.col("source_key").isin(list(sources)))
        records = records.filter(F.col("source_key").isin(list(sources)))
    if failed_sources is not None:
        broken = store(failed_sources.join(catalog.select("source_key").distinct(), "source_key")
                       .groupBy("source_key").agg(F.min("message").alias("message")),
                       f"{out_dir}/failed_sources/run_id={run_id}")
        catalog = catalog.join(broken, "source_key", "left_anti")
    # One pass over the record keys gives every source with records and where
    # its records end; parents are settled from it and stored (one row per
    # source), so the size check before broadcasting them reads a small table.
    source_ends = store(
        records.groupBy("source_key").agg((F.max("record_offset") + 1).alias("__end")),
        f"{out_dir}/sources/run_id={run_id}")
    attached = broadcast_if_small(store(pg.attach_parents(source_ends, parents),
                                        f"{out_dir}/attached/run_id={run_id}"))
    targets, starts, ends = _plan(records, mappings, checkpoints, attached, catalog,
                                  page_size, source_ends)
    # Stage the run's targets once so delivery and book-keeping read the same rows.
    staged_path = f"{out_dir}/staged/run_id={run_id}"
    targets.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    outcomes_path = f"{out_dir}/outcomes/run_id={run_id}"
    if send is None:
        outcomes = deliver.deliver_to_table(spark, staged, out_dir, run_id, now)
    else:
        outcomes = deliver.deliver_with_send(staged, send, run_id, now,
                                             answers_path=f"{out_dir}/answers/run_id={run_id}")
    if failed_sources is not None:
        stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
        outcomes = outcomes.unionByName(broken.select(
            F.lit(run_id).cast("long").alias("run_id"), "source_key", F.lit(False).alias("saved"),
            "message", stamp.alias("ts")), allowMissingColumns=True)
    stored_outcomes = store(outcomes.select(*[c for c in deliver.OUTCOME_COLUMNS if c != "run_id"]),
                            outcomes_path).withColumn(
        "run_id", F.lit(run_id).cast("long")).select(*deliver.OUTCOME_COLUMNS)

    ledger_path = f"{out_dir}/ledger/run_id={run_id}"
    ledger_rows = dead_letter(stored_outcomes).withColumn("day", utc_day("created_at"))
    ledger_rows.write.mode("overwrite").partitionBy("day").parquet(ledger_path)

    # Checkpoints: every page is fully attempted once its outcomes are stored
    # (failed records count as attempted, records that are not contactable
    # are passed over), so each source moves past the last record it read.
    reached = (ends.join(starts, "source_key", "left")
               .join(attached.select("source_key", "parent_id"), "source_key", "left"))
    advanced = reached.select(
        F.lit(run_id).cast("long").alias("run_id"), "source_key", "parent_id",
        F.greatest(F.coalesce(F.col("start_offset"), F.lit(0)), F.col("__end")).cast("long")
        .alias("last_offset"),
        F.lit("completed").alias("status"))
    if failed_sources is not None:
        stood = (broken.join(starts, "source_key", "left")
                 .join(attached.select("source_key", "parent_id"), "source_key", "left"))
        advanced = advanced.unionByName(stood.select(
            F.lit(run_id).cast("long").alias("run_id"), "source_key", "parent_id",
            F.coalesce("start_offset", F.lit(0)).cast("long").alias("last_offset"),
            F.lit("failed").alias("status")))
    cps = checkpoints.filter(F.col("run_id") != run_id)
    pg.append_checkpoints(cps, advanced, now).write.mode("overwrite") \
        .parquet(f"{out_dir}/checkpoints/run_id={run_id}")

    # Parents: created ones join the table; totals grow by this run's saves.
    saves = (stored_outcomes.filter(F.col("saved")).groupBy("source_key")
             .agg(F.count(F.lit(1)).alias("__saves")))
    created = attached.filter(F.col("created")).select(
        "parent_id", "source_key", "label", "status", "results_count")
    table = parents.select(*created.columns).unionByName(created)
    totals = (table.join(saves, "source_key", "left")
              .join(attached.select("source_key", F.col("parent_id").alias("__chosen")),
                    "source_key", "left"))
    is_chosen = F.col("parent_id") == F.col("__chosen")
    new_total = F.col("results_count") + F.coalesce(F.col("__saves"), F.lit(0))
    updated = totals.select(
        "parent_id", "source_key", "label",
        F.when(is_chosen & F.col("__saves").isNotNull(),
               F.when(new_total > 0, F.lit(2)).otherwise(F.lit(3))).otherwise(F.col("status"))
        .cast("int").alias("status"),
        F.when(is_chosen, new_total).otherwise(F.col("results_count")).cast("long")
        .alias("results_count"))
    updated.write.mode("overwrite").parquet(f"{out_dir}/parents/run_id={run_id}")

    target_path = f"{out_dir}/target/run_id={run_id}"
    if send is None:
        fields = [c for c in staged.columns if c not in ("page_no", "record_identifier")]
        delivered = spark.read.schema(staged.select(*fields).schema).parquet(target_path)
    else:
        ok = stored_outcomes.filter(F.col("saved")).select("source_key", "record_offset")
        delivered = staged.join(ok, ["source_key", "record_offset"], "left_semi")
    return MigrationResult(
        targets=delivered.select("source_key", "record_offset", "parent_id", *TARGET_FIELDS),
        outcomes=stored_outcomes,
        ledger=spark.read.schema(ledger_rows.schema).parquet(ledger_path),
        checkpoints=spark.read.parquet(f"{out_dir}/checkpoints/run_id={run_id}"),
        parents=spark.read.parquet(f"{out_dir}/parents/run_id={run_id}"))
