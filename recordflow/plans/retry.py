"""Running sources again that failed or were halted, from where they stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators import mapping as mp
from recordflow.operators import progress as pg
from recordflow.operators._util import broadcast_if_small
from recordflow.schema import TARGET_FIELDS
from recordflow.sources.tables import store


def retry_sources(records: DataFrame, mappings: DataFrame, checkpoints: DataFrame,
                  parents: DataFrame, out_dir: str, run_id: int, now=None) -> DataFrame:
    """Start run ``run_id`` over every source whose latest checkpoint failed or was halted.

    Returns one row per such source: where it went on (``from_offset``), how many
    records were ``sent`` and where the run ends. Only these sources' records from
    there on are read further. Stored under ``out_dir``: ``target`` (the records
    sent, with their parent), ``checkpoints`` (all earlier rows as they are and
    the new run's), ``parents`` (with those created) and ``refused_mappings``.
    """
    stopped = broadcast_if_small(
        pg.latest_checkpoints(checkpoints).where(F.col("status").isin("failed", "halted"))
        .select("source_key", F.col("last_offset").alias("from_offset")))
    left = records.join(stopped, "source_key").where("record_offset >= from_offset")
    ends = store(left.groupBy("source_key").agg((F.max("record_offset") + 1).alias("end")),
                 f"{out_dir}/ends/run_id={run_id}")
    attached = broadcast_if_small(store(pg.attach_parents(ends, parents),
                                        f"{out_dir}/attached/run_id={run_id}"))
    targets = mp.build_target_records(left.drop("from_offset"), mappings,
                                      refused_path=f"{out_dir}/refused_mappings/run_id={run_id}")
    sent = store(targets.join(attached.select("source_key", "parent_id"), "source_key")
                 .select("source_key", "record_offset", "parent_id", *TARGET_FIELDS),
                 f"{out_dir}/target/run_id={run_id}", ("source_key",))
    done = store(
        stopped.join(sent.groupBy("source_key").agg(F.count("*").alias("sent")), "source_key", "left")
        .join(ends, "source_key", "left")
        .select("source_key", "from_offset", F.coalesce("sent", F.lit(0)).cast("long").alias("sent"),
                F.coalesce("end", "from_offset").alias("last_offset")),
        f"{out_dir}/retried/run_id={run_id}")
    known = (pg.latest_checkpoints(checkpoints).select("source_key", F.col("parent_id").alias("known"))
             .join(attached.select("source_key", "parent_id"), "source_key", "left"))
    new = done.join(known, "source_key").select(
        F.lit(run_id).cast("long").alias("run_id"), "source_key",
        F.coalesce("parent_id", "known").alias("parent_id"), "last_offset",
        F.lit("completed").alias("status"))
    # Not ``run_id=``, which would replace the rows' own run ids when the folder is read.
    store(pg.append_checkpoints(checkpoints, new, now), f"{out_dir}/checkpoints/after_run={run_id}")
    columns = ["parent_id", "source_key", "label", "status", "results_count"]
    store(parents.select(*columns).unionByName(attached.where("created").select(*columns)),
          f"{out_dir}/parents/run_id={run_id}")
    return done
