"""Run progress: checkpoints, outcomes, parents and how much work remains.

One stored *outcomes* table (one row per delivery attempt) is the source of
truth for saved and failed counts, parent totals and checkpoint advances;
nothing is kept as a separately updated counter.

Outcome tables are at-least-once, so rows equal in every column are counted
once. Per-source summaries aggregate partially before their shuffle, so a
hot source costs one partial row per task rather than one task for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators._util import broadcast_if_small, running_total, with_scalars

PAIR = ["source_key", "record_offset"]


# -- checkpoints ---------------------------------------------------------------

def latest_checkpoints(checkpoints: DataFrame, run_id: int | None = None,
                       source_key: str | None = None) -> DataFrame:
    """The current checkpoint per source: latest ``updated_at``, then highest id.

    A later update beats a higher id. Optionally limited to one run or source.
    """
    c = checkpoints
    if run_id is not None:
        c = c.filter(F.col("run_id") == run_id)
    if source_key is not None:
        c = c.filter(F.col("source_key") == source_key)
    cols = [x for x in c.columns if x != "source_key"]
    best = c.groupBy("source_key").agg(
        F.max_by(F.struct(*cols), F.struct("updated_at", "id")).alias("r"))
    return best.select("source_key", "r.*")


def seed_checkpoints(checkpoints: DataFrame, sources: DataFrame, run_id: int) -> DataFrame:
    """Checkpoints of a new run, one per source.

    A source that already has a checkpoint in ``run_id`` keeps it; any other
    starts ``pending`` with the offset and parent of its latest checkpoint of
    any run, or 0 and null. Rows of other runs are not returned.
    """
    srcs = sources.select("source_key").distinct()
    own = latest_checkpoints(checkpoints, run_id=run_id).select(
        "source_key", "parent_id", "last_offset", "status", F.lit(False).alias("is_new"))
    latest = latest_checkpoints(checkpoints).select(
        "source_key", F.col("parent_id").alias("__p"), F.col("last_offset").alias("__o"))
    fresh = (srcs.join(own.select("source_key"), "source_key", "left_anti")
             .join(broadcast_if_small(latest), "source_key", "left")
             .select("source_key", F.col("__p").alias("parent_id"),
                     F.coalesce(F.col("__o"), F.lit(0)).cast("long").alias("last_offset"),
                     F.lit("pending").alias("status"), F.lit(True).alias("is_new")))
    kept = own.join(srcs, "source_key", "left_semi")
    return (kept.unionByName(fresh)
            .select(F.lit(run_id).cast("long").alias("run_id"), "source_key", "parent_id",
                    "last_offset", "status", "is_new"))


def resume_records(records: DataFrame, checkpoints: DataFrame, catalog: DataFrame,
                   sources: list[str] | None = None) -> DataFrame:
    """Records still to do: catalog sources, at or past their latest checkpoint.

    A completed source is read again from its offset, so appended records are
    picked up. Passing ``sources`` retries just those sources.
    """
    latest = latest_checkpoints(checkpoints).select("source_key", F.col("last_offset").alias("__from"))
    allowed = catalog.select("source_key").distinct()
    if sources is not None:
        allowed = allowed.filter(F.col("source_key").isin(list(sources)))
        records = records.filter(F.col("source_key").isin(list(sources)))
    return (records.join(broadcast_if_small(allowed), "source_key", "left_semi")
            .join(broadcast_if_small(latest), "source_key", "left")
            .filter(F.col("record_offset") >= F.coalesce(F.col("__from"), F.lit(0)))
            .drop("__from"))


def page_attempts(pages: DataFrame, outcomes: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per checkpoint and page still ahead of it: whether every record was attempted.

    ``pages`` holds ``(source_key, page_offset, row_count)``; a record counts
    as attempted when the checkpoint's run has an outcome for it, saved or
    failed. Only pages that reach past each checkpoint's ``last_offset`` are
    expanded to their record offsets, and those are matched by an equi-join
    on ``(run, source, offset)``, which spreads a hot source over many tasks.
    The checkpoints (one row per source of a run) are the broadcast side, so
    the pages are never shuffled by source.
    """
    attempted = (outcomes.filter(F.col("record_offset").isNotNull())
                 .select("run_id", "source_key", "record_offset").distinct()
                 .withColumn("__hit", F.lit(1)))
    cps = broadcast_if_small(checkpoints.select(
        F.col("id").alias("__cp"), "run_id", F.col("source_key").alias("__src"),
        F.col("last_offset").alias("__from")))
    page_end = F.col("page_offset") + F.col("row_count")
    ahead = pages.join(cps, (pages["source_key"] == F.col("__src"))
                       & ((page_end > F.col("__from")) | (F.col("page_offset") >= F.col("__from"))),
                       "inner")
    first = F.greatest("page_offset", "__from")
    offsets = F.when(page_end > first, F.sequence(first, page_end - 1))
    expected = ahead.select("__cp", "run_id", "source_key", "page_offset", "row_count",
                            F.greatest(page_end - first, F.lit(0)).alias("__due"),
                            F.explode_outer(offsets).alias("record_offset"))
    return (expected.join(attempted, ["run_id", "source_key", "record_offset"], "left")
            .groupBy("__cp", "source_key", "page_offset", "row_count", "__due")
            .agg(F.count("__hit").alias("attempted"))
            .withColumn("complete", F.col("attempted") >= F.col("__due")).drop("__due"))


def advance_checkpoints(checkpoints: DataFrame, outcomes: DataFrame, pages: DataFrame,
                        parents: DataFrame | None = None, now=None,
                        run_id: int | None = None) -> DataFrame:
    """Move each checkpoint past the unbroken run of fully attempted pages.

    Starting from the page that holds ``last_offset``, a checkpoint moves on
    from page to page and stops at the first that was not fully attempted in
    its run, or where the next page is missing because it failed or was never
    read: what lies behind a hole is read again rather than skipped.
    ``pages`` holds the successful pages, each once.

    A source-level failure in the run marks a checkpoint ``failed``, reaching
    the feed's final short page ``completed``, any other move ``running``; one
    that doesn't move keeps its status. With ``run_id`` only that run's
    checkpoints change. The parent id is filled from ``parents`` when missing.
    """
    mine = F.lit(True) if run_id is None else F.col("run_id") == F.lit(run_id)
    page_end = (F.col("page_offset") + F.col("row_count")).alias("__end")
    starts = pages.select("source_key", F.col("page_offset").alias("__end"),
                          F.lit(True).alias("__next")).distinct()
    ends = (pages.select("source_key", "page_offset", "is_last", page_end)
            .join(starts, ["source_key", "__end"], "left"))
    done = page_attempts(pages, outcomes, checkpoints.filter(mine))
    # A checkpoint may stop before an incomplete page and after one without successor.
    stop = (F.when(~F.col("complete"), F.col("page_offset"))
            .when(F.col("is_last") | F.col("__next").isNull(), F.col("__end")))
    per_cp = (done.join(ends, ["source_key", "page_offset"], "inner")
              .groupBy(F.col("__cp").alias("id"))
              .agg(F.min(stop).alias("__stop"), F.min("page_offset").alias("__first")))
    feed_end = ends.filter("is_last").groupBy("source_key").agg(F.min("__end").alias("__feed_end"))
    src_fail = (outcomes.filter(F.col("record_offset").isNull() & ~F.col("saved"))
                .select("run_id", "source_key").distinct().withColumn("__failed", F.lit(True)))
    # Every side here has one row per checkpoint, source or failed (run,
    # source): small joins that Spark plans on its own.
    out = (checkpoints.join(per_cp, "id", "left")
           .join(feed_end, "source_key", "left")
           .join(src_fail, ["run_id", "source_key"], "left"))
    here = F.col("last_offset")
    new_offset = F.when(F.col("__first") <= here, F.greatest(here, F.col("__stop"))).otherwise(here)
    status = (F.when(~mine, F.col("status"))
              .when(F.col("__failed"), F.lit("failed"))
              .when((new_offset > here) & (new_offset >= F.col("__feed_end")), F.lit("completed"))
              .when(new_offset > here, F.lit("running"))
              .otherwise(F.col("status")))
    parent = F.col("parent_id")
    if parents is not None:
        first_parent = parents.groupBy("source_key").agg(F.min("parent_id").alias("__parent"))
        out = out.join(broadcast_if_small(first_parent), "source_key", "left")
        parent = F.when(mine, F.coalesce("parent_id", "__parent")).otherwise(F.col("parent_id"))
    updated = F.col("updated_at")
    if now is not None:
        updated = F.when(mine, F.lit(now).cast("timestamp")).otherwise(updated)
    return out.select("id", "run_id", "source_key", parent.alias("parent_id"),
                      here.alias("previous_offset"),
                      new_offset.cast("long").alias("last_offset"), status.alias("status"),
                      updated.alias("updated_at"))


# -- outcomes ------------------------------------------------------------------

def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes with exact repeats removed (delivery is at-least-once)."""
    return outcomes.dropDuplicates()


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run and source: saved and failed record counts and final status.

    A source-level failure (null offset) makes the source ``failed`` without
    adding to ``failed_count``; record failures leave it ``completed``.
    """
    o = distinct_outcomes(outcomes)
    return (o.groupBy("run_id", "source_key")
            .agg(F.count_if(F.col("saved")).alias("saved_count"),
                 F.count_if(~F.col("saved") & F.col("record_offset").isNotNull()).alias("failed_count"),
                 F.bool_or(F.col("record_offset").isNull() & ~F.col("saved")).alias("__src_failed"))
            .select("run_id", "source_key", "saved_count", "failed_count",
                    F.when(F.col("__src_failed"), "failed").otherwise("completed").alias("status")))


def saved_record_index(outcomes: DataFrame) -> DataFrame:
    """Every saved record with its target id; ``saves`` above 1 means duplicates."""
    saved = outcomes.filter(F.col("saved") & F.col("record_offset").isNotNull())
    return (saved.groupBy(*PAIR)
            .agg(F.max_by(F.struct("target_id", "ts"), F.struct("ts", "target_id")).alias("r"),
                 F.count_distinct("target_id").alias("saves"))
            .select(*PAIR, F.col("r.target_id").alias("target_id"),
                    F.col("r.ts").alias("saved_at"), "saves"))


def unsaved_records(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Records never saved in any run, with failed attempts and the latest reason."""
    pairs = records.select(*PAIR).distinct()
    saved = outcomes.filter(F.col("saved")).select(*PAIR)
    failed = outcomes.filter(~F.col("saved") & F.col("record_offset").isNotNull())
    per_ts = (failed.groupBy(*PAIR, "ts")
              .agg(F.count_distinct("run_id").alias("__n"), F.min("message").alias("__msg")))
    per_pair = per_ts.groupBy(*PAIR).agg(
        F.sum("__n").alias("attempts"), F.max("ts").alias("last_failed_at"),
        F.max_by("__msg", "ts").alias("last_reason"))
    return (pairs.join(saved, PAIR, "left_anti")
            .join(per_pair, PAIR, "left")
            .select(*PAIR, F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    "last_failed_at", "last_reason"))


# -- parents -------------------------------------------------------------------

def first_parents(parents: DataFrame) -> DataFrame:
    """The parent of each source: its row with the lowest ``parent_id``."""
    return (parents.groupBy("source_key")
            .agg(F.min_by(F.struct("parent_id", "label", "status", "results_count"), "parent_id")
                 .alias("r"))
            .select("source_key", "r.*"))


def attach_parents(sources_with_records: DataFrame, parents: DataFrame) -> DataFrame:
    """The parent of every source that has records, creating missing ones.

    New parents get status 1, a zero count, a label naming the source and an
    id above every existing one.
    """
    srcs = sources_with_records.select("source_key").distinct()
    have = first_parents(parents)
    existing = (have.join(srcs, "source_key", "left_semi")
                .select("source_key", "parent_id", F.lit(False).alias("created"),
                        "status", "results_count", "label"))
    top = parents.agg(F.coalesce(F.max("parent_id"), F.lit(0)).alias("__top"))
    missing = srcs.join(have.select("source_key"), "source_key", "left_anti")
    # Sources are few (one row each), so numbering them in one window is cheap.
    w = Window.orderBy("source_key")
    created = (with_scalars(missing, top)
               .select("source_key",
                       (F.col("__top") + F.row_number().over(w)).cast("long").alias("parent_id"),
                       F.lit(True).alias("created"), F.lit(1).alias("status"),
                       F.lit(0).cast("long").alias("results_count"),
                       F.concat(F.lit("Lead import "), F.col("source_key"), F.lit(" companies"))
                       .alias("label")))
    return existing.unionByName(created)


def parent_progress(outcomes: DataFrame, parents: DataFrame) -> DataFrame:
    """Total and status a source's parent shows after each delivered page."""
    o = distinct_outcomes(outcomes).filter(F.col("page_no").isNotNull())
    pages = o.groupBy("source_key", "page_no").agg(F.count_if(F.col("saved")).alias("saves"))
    par = first_parents(parents).select("source_key", "parent_id", "results_count")
    pages = pages.join(broadcast_if_small(par), "source_key", "inner")
    ran = running_total(pages, "source_key", "page_no", "saves", "__cum", last="__is_last")
    total = F.col("results_count") + F.col("__cum")
    is_last = F.col("__is_last")
    return (ran.filter((F.col("saves") > 0) | is_last)
            .select("source_key", "parent_id", "page_no", total.cast("long").alias("total"),
                    F.when(~is_last, F.lit(1)).when(total > 0, F.lit(2)).otherwise(F.lit(3))
                    .cast("int").alias("status")))


def reconcile_parent_totals(parents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each parent's stored count against saves derived from outcomes."""
    derived = (outcomes.filter(F.col("saved") & F.col("record_offset").isNotNull())
               .select(*PAIR).distinct()
               .groupBy("source_key").agg(F.count(F.lit(1)).alias("__derived")))
    shared = parents.groupBy("source_key").agg((F.count(F.lit(1)) > 1).alias("shared"))
    return (parents.join(derived, "source_key", "left").join(shared, "source_key", "left")
            .select("parent_id", "source_key", "results_count",
                    F.coalesce(F.col("__derived"), F.lit(0)).cast("long").alias("derived_count"),
                    (F.col("results_count") - F.coalesce(F.col("__derived"), F.lit(0)))
                    .cast("long").alias("drift"),
                    "shared"))


# -- sources -------------------------------------------------------------------

def _false_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(False)).alias(c)


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def migratable_sources(catalog: DataFrame, mappings: DataFrame, records: DataFrame) -> DataFrame:
    """Every known source with flags and whether the migration may run it."""
    listed = catalog.select("source_key").distinct().withColumn("in_catalog", F.lit(True))
    mapped = mappings.select("source_key").distinct().withColumn("has_mappings", F.lit(True))
    held = records.select("source_key").distinct().withColumn("has_records", F.lit(True))
    allk = (listed.join(mapped, "source_key", "full_outer")
            .join(held, "source_key", "full_outer"))
    out = allk.select("source_key", _false_if_null("in_catalog"), _false_if_null("has_mappings"),
                      _false_if_null("has_records"))
    return out.withColumn(
        "state", F.when(F.col("in_catalog") & F.col("has_mappings"), "ready")
        .when(F.col("in_catalog"), "unmapped").otherwise("unlisted"))


def source_progress(records: DataFrame, checkpoints: DataFrame, outcomes: DataFrame,
                    errors: DataFrame) -> DataFrame:
    """Per source with records: available, remaining, saved, failing, done share."""
    offs = records.select(*PAIR).distinct()
    latest = latest_checkpoints(checkpoints).select("source_key", F.col("last_offset").alias("__from"))
    saved = (outcomes.filter(F.col("saved") & F.col("record_offset").isNotNull())
             .select(*PAIR).distinct())
    failing = (errors.filter(~F.col("resolved") & F.col("record_offset").isNotNull())
               .select(*PAIR).distinct().join(saved, PAIR, "left_anti"))
    avail = (offs.join(broadcast_if_small(latest), "source_key", "left")
             .groupBy("source_key")
             .agg(F.count(F.lit(1)).alias("records"),
                  F.count_if(F.col("record_offset") >= F.coalesce(F.col("__from"), F.lit(0)))
                  .alias("remaining")))
    n_saved = saved.groupBy("source_key").agg(F.count(F.lit(1)).alias("saved"))
    n_fail = failing.groupBy("source_key").agg(F.count(F.lit(1)).alias("failing"))
    out = avail.join(n_saved, "source_key", "left").join(n_fail, "source_key", "left")
    return out.select("source_key", "records", "remaining", _zero_if_null("saved"),
                      _zero_if_null("failing")).withColumn(
        "done_share", F.col("saved").cast("double") / F.col("records"))


def status_report(runs: DataFrame, checkpoints: DataFrame, errors: DataFrame) -> DataFrame:
    """Dashboard status: newest run, current checkpoint and unresolved errors per source."""
    newest = runs.agg(F.max_by(F.struct("id", "status"), "id").alias("r")).filter(
        F.col("r").isNotNull()).select(F.col("r.id").alias("run_id"),
                                       F.col("r.status").alias("run_status"))
    latest = latest_checkpoints(checkpoints).select("source_key", "status", "last_offset")
    unresolved = errors.filter(~F.col("resolved"))
    per_src = unresolved.groupBy("source_key").agg(F.count(F.lit(1)).alias("unresolved_errors"))
    total = unresolved.agg(F.count(F.lit(1)).alias("total_unresolved"))
    with_run = with_scalars(with_scalars(latest.join(per_src, "source_key", "left"), newest), total)
    return (with_run.filter(F.col("run_id").isNotNull())
            .select("run_id", "run_status", "source_key",
                    F.col("status").alias("checkpoint_status"), "last_offset",
                    F.col("status").isin("failed", "halted").alias("retryable"),
                    F.coalesce(F.col("unresolved_errors"), F.lit(0)).cast("long")
                    .alias("unresolved_errors"),
                    "total_unresolved"))


def append_checkpoints(existing: DataFrame, new_rows: DataFrame, now=None) -> DataFrame:
    """The checkpoint table with ``new_rows`` appended under fresh ids.

    New ids continue above the highest existing id, numbered by source; runs
    and checkpoints are few, so this numbering window is small.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("__top"))
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    w = Window.orderBy("run_id", "source_key")
    added = (with_scalars(new_rows, top)
             .select((F.col("__top") + F.row_number().over(w)).cast("long").alias("id"),
                     "run_id", "source_key", "parent_id", "last_offset", "status",
                     stamp.alias("created_at"), stamp.alias("updated_at")))
    return existing.select(*added.columns).unionByName(added)
