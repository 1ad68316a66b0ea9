"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``<table>.parquet`` each) and returns a DataFrame. Jobs whose
work includes storing results (a refreshed catalog, a settled ledger, a
delivery) write them under a fresh folder of the session's shared work root
(``spark.checkpoint.dir``) and return the stored rows read back, which also
cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow import vocabulary
from recordflow.operators import acks
from recordflow.operators import ledger as lg
from recordflow.operators import ledger_pages as lp
from recordflow.operators import mapping as mp
from recordflow.operators import progress as pg
from recordflow.operators import records as rc
from recordflow.operators import registry
from recordflow.operators._util import broadcast_if_small, with_scalars
from recordflow.operators import reports as rp
from recordflow.plans import bootstrap
from recordflow.plans import deliver as delivery
from recordflow.plans import migrate as migration
from recordflow.plans import replay, retry
from recordflow.plans.feed_migration import run_feed_migration
from recordflow.session import fresh_path
from recordflow.sources import catalog, feed
from recordflow.sources.tables import read_table, spread, store
from recordflow.streaming import jobs as streams

RECORD_COLUMNS = ["source_key", "record_offset", "fetched_at", "attrs"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "lead_records").select(*RECORD_COLUMNS))


def _mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "field_mappings")


# -- cleansing ---------------------------------------------------------------

def strip_control_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.strip_control_chars(_records(spark, tables_dir))


def repair_mojibake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.repair_mojibake(_records(spark, tables_dir))


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.collapse_whitespace(_records(spark, tables_dir))


def normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.normalize_nulls(_records(spark, tables_dir))


def sanitize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.sanitize_records(_records(spark, tables_dir))


def filter_contactable(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = rc.sanitize_records(_records(spark, tables_dir))
    return rc.filter_contactable(clean, _mappings(spark, tables_dir))


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.dedupe_records(_records(spark, tables_dir))


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split cleansed records into deliverable ones and quarantined ones.

    Both are stored side by side in one pass, as the ``lane=clean`` and
    ``lane=quarantine`` partitions of one fresh folder; the quarantined rows
    are returned.
    """
    clean = rc.sanitize_records(_records(spark, tables_dir))
    flagged = rc.quarantine_reason(clean, _mappings(spark, tables_dir))
    out = fresh_path(spark, "quarantine_records")
    lane = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    stored = store(flagged.withColumn("lane", lane), out, ("lane",))
    return (stored.filter(F.col("lane") == "quarantine")
            .select("source_key", "record_offset", "reason"))


def column_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.column_fill_rates(_records(spark, tables_dir))


# -- mapping -----------------------------------------------------------------

def _clean_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.sanitize_records(rc.current_records(_records(spark, tables_dir)))


def apply_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = mp.usable_mappings(_mappings(spark, tables_dir))
    return mp.apply_mappings(_clean_current(spark, tables_dir), good)


def pack_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.pack_json_fields(_clean_current(spark, tables_dir), _mappings(spark, tables_dir))


def build_target_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contactable lead in the target schema; refused mappings are stored."""
    return mp.build_target_records(_records(spark, tables_dir), _mappings(spark, tables_dir),
                                   refused_path=fresh_path(spark, "refused-mappings"))


def preview_mapping_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the admin's mapping edits would change in the leads' target fields."""
    mappings = _mappings(spark, tables_dir)
    edited = registry.override_mappings(mappings, read_table(spark, tables_dir, "mapping_edits"))
    return mp.preview_mappings(_records(spark, tables_dir), mappings, edited)


def overwritten_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source column, how often its value is lost to another column of the same field."""
    return mp.overwritten_values(_records(spark, tables_dir), _mappings(spark, tables_dir))


def validate_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.validate_mappings(_mappings(spark, tables_dir))


def discover_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.discover_columns(_records(spark, tables_dir))


def sample_per_source(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` records of each source by feed position."""
    return rc.sample_per_source(_records(spark, tables_dir), n=n)


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    discovered = rc.discover_columns(_records(spark, tables_dir))
    return mp.mapping_coverage(discovered, _mappings(spark, tables_dir))


# -- catalog and feed -----------------------------------------------------------

def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_listings")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.refresh_catalog(_listings(spark, tables_dir))


def extract_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.extract_catalog(_listings(spark, tables_dir))


def refresh_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the source catalog and store it under a new path."""
    out = fresh_path(spark, "catalog")
    _catalog(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sync_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest usable listing into the catalog of the earlier ones.

    The catalog of every usable listing but the newest is the existing one;
    the newest listing's sources are merged into it, flagging new sources.
    The merged catalog is stored under a new path.
    """
    listings = _listings(spark, tables_dir)
    listed = catalog.listed_sources(listings)
    newest = listed.agg(F.max_by("listing_id", F.struct("listed_at", "listing_id"))
                        .alias("__newest"))
    is_newest = F.col("listing_id") == F.col("__newest")
    earlier = (listings.join(newest, F.col("listing_id") == F.col("__newest"), "left_anti"))
    latest = with_scalars(listed, newest).filter(is_newest).drop("__newest")
    merged = catalog.sync_catalog(catalog.refresh_catalog(earlier), latest)
    out = fresh_path(spark, "catalog")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split stored page bodies; records and rejects are stored side by side.

    Valid objects land in ``valid=true`` and rejects (kept with their
    offsets) in ``valid=false``, partitioned by source, so a rerun overwrites
    the same keyed rows.
    """
    out = fresh_path(spark, "feed_records")
    stored = store(feed.ingest_feed_pages(_pages(spark, tables_dir)), out, ("valid", "source_key"))
    return stored.select("source_key", "page_offset", "record_offset", "valid", "attrs")


def feed_page_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_page_status(_pages(spark, tables_dir))


def stringify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.stringify_values(_pages(spark, tables_dir))


# -- registry ---------------------------------------------------------------------

def _seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.with_file_order(read_table(spark, tables_dir, "mapping_seed"))


def deduce_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    discovered = rc.discover_columns(_records(spark, tables_dir))
    return registry.deduce_mappings(discovered, vocabulary.rules_frame(spark))


def normalize_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.normalize_seed(_seed(spark, tables_dir))


def merge_new_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    proposed = registry.normalize_seed(_seed(spark, tables_dir))
    return registry.merge_new_mappings(_mappings(spark, tables_dir), proposed)


def seed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many curated seed mappings a load adds and how many it skips as present."""
    proposed = registry.normalize_seed(_seed(spark, tables_dir))
    return registry.merge_counts(proposed, _mappings(spark, tables_dir))


def override_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply admin edits and store the edited registry under a new path."""
    edits = read_table(spark, tables_dir, "mapping_edits")
    edited = registry.override_mappings(_mappings(spark, tables_dir), edits)
    out = fresh_path(spark, "mappings")
    edited.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("id", "source_key", "source_column",
                                          "destination_field", "transform", "origin",
                                          "updated_at")


def select_mappings(spark: SparkSession, tables_dir: str, source_key: str = "BR") -> DataFrame:
    """One source's mappings in the order that decides which column wins."""
    return registry.select_mappings(_mappings(spark, tables_dir), source_key=source_key).select(
        "rank", "id", "source_table", "source_column", "destination_field", "additional_info_key")


def bootstrap_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = bootstrap.run_bootstrap(
        spark, _listings(spark, tables_dir), _records(spark, tables_dir),
        _mappings(spark, tables_dir), _pages(spark, tables_dir),
        out_dir=fresh_path(spark, "bootstrap"))
    return result.registry


def bootstrap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = bootstrap.plan_bootstrap(
        spark, _listings(spark, tables_dir), _records(spark, tables_dir),
        _mappings(spark, tables_dir), _pages(spark, tables_dir))
    return result.summary


def migratable_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.migratable_sources(_catalog(spark, tables_dir), _mappings(spark, tables_dir),
                                 _records(spark, tables_dir))


# -- checkpoints, outcomes, parents -------------------------------------------------

def _checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_checkpoints")


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_outcomes")


def _errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "import_errors")


def _parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_parents")


def latest_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.latest_checkpoints(_checkpoints(spark, tables_dir)).select(
        "source_key", "id", "run_id", "parent_id", "last_offset", "status", "updated_at")


def seed_checkpoints(spark: SparkSession, tables_dir: str, run_id: int = 13) -> DataFrame:
    """Seed the checkpoints of run ``run_id`` and append them to a new checkpoint table."""
    cps = _checkpoints(spark, tables_dir)
    seeded = pg.seed_checkpoints(cps, _catalog(spark, tables_dir), run_id)
    out = fresh_path(spark, "checkpoints")
    seeded.write.mode("overwrite").parquet(out + "/seeded")
    stored = spark.read.parquet(out + "/seeded")
    appended = pg.append_checkpoints(cps, stored.filter(F.col("is_new")))
    appended.write.mode("overwrite").parquet(out + "/table")
    return stored.select("run_id", "source_key", "parent_id", "last_offset", "status")


def resume_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Both fetches of a record are still to do or neither is, so only those are deduplicated.
    return rc.current_records(pg.resume_records(
        _records(spark, tables_dir), _checkpoints(spark, tables_dir), _catalog(spark, tables_dir)))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.run_summary(_outcomes(spark, tables_dir))


def saved_record_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.saved_record_index(_outcomes(spark, tables_dir))


def unsaved_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.unsaved_records(_records(spark, tables_dir), _outcomes(spark, tables_dir))


def parent_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.parent_progress(_outcomes(spark, tables_dir), _parents(spark, tables_dir))


def reconcile_parent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.reconcile_parent_totals(_parents(spark, tables_dir), _outcomes(spark, tables_dir))


def attach_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find or create each source's parent; new parents join a new parent table."""
    parents = _parents(spark, tables_dir)
    attached = pg.attach_parents(_records(spark, tables_dir), parents)
    out = fresh_path(spark, "parents")
    attached.write.mode("overwrite").parquet(out + "/attached")
    stored = spark.read.parquet(out + "/attached")
    new = stored.filter(F.col("created")).select("parent_id", "source_key", "label", "status",
                                                 "results_count")
    parents.unionByName(new).write.mode("overwrite").parquet(out + "/table")
    return stored.select("source_key", "parent_id", "created", "status", "results_count")


def status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.status_report(read_table(spark, tables_dir, "migration_runs"),
                            _checkpoints(spark, tables_dir), _errors(spark, tables_dir))


def source_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.source_progress(_records(spark, tables_dir), _checkpoints(spark, tables_dir),
                              _outcomes(spark, tables_dir), _errors(spark, tables_dir))


def advance_checkpoints(spark: SparkSession, tables_dir: str,
                        run_id: int | None = None) -> DataFrame:
    """Every checkpoint, those of one run (default: the newest) moved past what it attempted."""
    checkpoints = _checkpoints(spark, tables_dir)
    if run_id is None:
        run_id = checkpoints.agg(F.max("run_id")).first()[0]
    pages = store(feed.feed_pages_for_progress(_pages(spark, tables_dir)),
                  fresh_path(spark, "feed-progress"))
    return pg.advance_checkpoints(checkpoints, _outcomes(spark, tables_dir), pages,
                                  _parents(spark, tables_dir), run_id=run_id)


# -- acknowledgements and ledger ------------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sink_responses")


def classify_acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acks.classify_acks(_responses(spark, tables_dir))


def close_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match the target's answers to the leads sent; records not saved go to a ledger."""
    out = fresh_path(spark, "close-delivery")
    sent = build_target_records(spark, tables_dir).select("source_key", "record_offset")
    closed = store(acks.close_delivery(sent, _responses(spark, tables_dir)), out + "/outcomes")
    failed = closed.filter(~F.col("saved")).select(
        F.lit(_next_run_id(spark, tables_dir)).cast("long").alias("run_id"), "source_key",
        "record_offset", F.lit(None).cast("string").alias("record_identifier"),
        F.lit("Record not saved").alias("message"), F.col("reason").alias("cause"),
        F.current_timestamp().alias("ts"))
    store(lg.ledger_rows(failed), out + "/ledger")
    return closed


def classify_parent_acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acks.classify_parent_acks(_responses(spark, tables_dir))


def dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter failed outcomes into a ledger partitioned by day."""
    rows = lg.dead_letter(_outcomes(spark, tables_dir))
    out = fresh_path(spark, "ledger")
    stored = store(rows.withColumn("day", rp.utc_day("created_at")), out, ("day",))
    return stored.select(*lg.LEDGER_COLUMNS)


def filter_errors(spark: SparkSession, tables_dir: str, run_id: int | None = 3,
                  source_key: str | None = "BR", resolved: bool | None = False,
                  id: int | None = None) -> DataFrame:
    """Ledger rows matching every filter that is set."""
    return lg.filter_errors(_errors(spark, tables_dir), run_id=run_id, source_key=source_key,
                            resolved=resolved, id=id)


def page_errors(spark: SparkSession, tables_dir: str, limit: int | None = 50,
                offset: int | None = 100, source_key: str | None = "BR") -> DataFrame:
    """One page of one source's ledger rows in id order, with the total of all matches."""
    return lg.page_errors(_errors(spark, tables_dir), limit=limit, offset=offset,
                          source_key=source_key).select(
        "position", "id", "run_id", "record_offset", "error_reason", "resolved", "created_at",
        "total")


def last_unresolved_errors(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The last page of unresolved errors in id order, from a ledger stored for paging."""
    path = fresh_path(spark, "paged-ledger")
    lp.store_ledger(_errors(spark, tables_dir), path)
    unresolved = lp.stored_ledger(spark, path).where("not resolved").count()
    offset = max(unresolved - 1, 0) // limit * limit
    return lp.page_stored_errors(spark, path, limit=limit, offset=offset, resolved=False).select(
        "position", "id", "run_id", "source_key", "record_offset", "error_reason", "created_at",
        "total")


def settle_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle the ledger against later outcomes and store it under a new path."""
    settled = lg.settle_errors(_errors(spark, tables_dir), _outcomes(spark, tables_dir))
    out = fresh_path(spark, "ledger")
    settled.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("id", "error_reason", "resolved", "created_at")


def identifier_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Not spread: that would move whole records, of which only identifiers are needed.
    return lg.identifier_drift(_errors(spark, tables_dir),
                               read_table(spark, tables_dir, "lead_records"))


def select_replay_batch(spark: SparkSession, tables_dir: str, cap: int | None = 200,
                        block_size: int = 20) -> DataFrame:
    """The oldest unresolved record-level errors for a bulk replay, numbered into blocks."""
    return lg.select_replay_batch(_errors(spark, tables_dir), cap=cap, block_size=block_size)


# -- reports -------------------------------------------------------------------------

def hourly_error_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.hourly_error_share(_errors(spark, tables_dir))


def hourly_error_share_day(spark: SparkSession, tables_dir: str,
                           day: str = "2025-12-23") -> DataFrame:
    """Ledger rows per UTC hour of ``day`` (``YYYY-MM-DD``) with their share of that day."""
    return rp.hourly_error_share(_errors(spark, tables_dir), day=day)


def daily_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily saves, stored as a daily totals table."""
    out = fresh_path(spark, "daily_saves")
    rp.daily_saved_counts(_outcomes(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy("day")


def daily_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.daily_error_counts(_errors(spark, tables_dir))


def _saved_vs_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.saved_vs_error(rp.daily_saved_counts(_outcomes(spark, tables_dir)),
                             rp.daily_error_counts(_errors(spark, tables_dir)))


def saved_vs_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved_vs_error(spark, tables_dir)


def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.weekly_rollup(_saved_vs_error(spark, tables_dir))


def recent_days(spark: SparkSession, tables_dir: str, limit: int = 14) -> DataFrame:
    """The latest ``limit`` days with saves or errors, oldest first."""
    return rp.recent_buckets(_saved_vs_error(spark, tables_dir), limit)


def recent_weeks(spark: SparkSession, tables_dir: str, limit: int = 8) -> DataFrame:
    """The latest ``limit`` ISO weeks with saves or errors, oldest first."""
    return rp.recent_buckets(rp.weekly_rollup(_saved_vs_error(spark, tables_dir)), limit)


# -- streams -------------------------------------------------------------------------

def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily saved and error counts kept by a stream over outcomes and the ledger."""
    out = fresh_path(spark, "stream_daily_counts")
    streams.daily_counts(streams.stream_table(spark, tables_dir, "delivery_outcomes"),
                         streams.stream_table(spark, tables_dir, "import_errors"),
                         out + "/result", out + "/checkpoint")
    return spark.read.parquet(out + "/result").orderBy("period")


def stream_hourly_error_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_hourly_error_share")
    streams.hourly_error_share(streams.stream_table(spark, tables_dir, "import_errors"),
                               out + "/result", out + "/checkpoint")
    return spark.read.parquet(out + "/result").orderBy(F.desc("day"), F.desc("hour"))


def stream_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_dead_letter")
    streams.dead_letter(streams.stream_table(spark, tables_dir, "delivery_outcomes"),
                        out + "/ledger", out + "/checkpoint")
    return spark.read.parquet(out + "/ledger").select(*lg.LEDGER_COLUMNS)


def stream_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_run_summary")
    streams.run_summary(streams.stream_table(spark, tables_dir, "delivery_outcomes"),
                        out + "/result", out + "/checkpoint")
    return spark.read.parquet(out + "/result")


def stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed pages split into records by a stream; rejects are the ``valid=false`` part."""
    out = fresh_path(spark, "stream_ingest_feed")
    streams.ingest_feed(streams.stream_table(spark, tables_dir, "feed_pages"),
                        out + "/records", out + "/checkpoint")
    return streams.current_feed_records(spark, out + "/records")


def stream_migrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental migration of arriving records; returns the delivered targets.

    Targets, outcomes and ledger rows are written per micro-batch; once the
    stream has caught up, the parents' totals raised by its saves are stored
    beside them.
    """
    out = fresh_path(spark, "stream_migrate")
    parents = _parents(spark, tables_dir)
    streams.migrate(streams.stream_table(spark, tables_dir, "lead_records"),
                    _mappings(spark, tables_dir), parents,
                    out + "/data", out + "/checkpoint", _next_run_id(spark, tables_dir))
    store(streams.parent_totals(spark, parents, out + "/data"), out + "/data/parents")
    return streams.current_targets(spark, out + "/data")


# -- migration ----------------------------------------------------------------------

def _next_run_id(spark: SparkSession, tables_dir: str) -> int:
    runs = read_table(spark, tables_dir, "migration_runs")
    return int(runs.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0])


def migrate_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the next migration run into a fresh folder; return the records it sent."""
    result = migration.run_migration(
        spark, _records(spark, tables_dir), _mappings(spark, tables_dir),
        _checkpoints(spark, tables_dir), _parents(spark, tables_dir),
        _catalog(spark, tables_dir), out_dir=fresh_path(spark, "migration"),
        run_id=_next_run_id(spark, tables_dir))
    return result.targets


def migrate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate all catalog sources from their raw feed pages; one row per outcome."""
    return run_feed_migration(
        spark, _pages(spark, tables_dir), _catalog(spark, tables_dir), _mappings(spark, tables_dir),
        _parents(spark, tables_dir), fresh_path(spark, "feed-migration"),
        _next_run_id(spark, tables_dir)).records


def retry_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every source again that failed or was halted, from where it stopped."""
    return retry.retry_sources(
        _records(spark, tables_dir), _mappings(spark, tables_dir), _checkpoints(spark, tables_dir),
        _parents(spark, tables_dir), fresh_path(spark, "retry"), _next_run_id(spark, tables_dir))


def deliver_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver every contactable lead to a table sink; one outcome per record.

    Records that cannot be delivered (empty, or nothing mapped) get a failed
    outcome with the reason; contactable ones are written and saved. The
    cleansed records are stored once and both sides read them.
    """
    good, refused_mappings = mp.usable_mappings(_mappings(spark, tables_dir))
    current = rc.current_records(_records(spark, tables_dir))
    paged = delivery.with_pages(delivery.identify(current), 50)
    out = fresh_path(spark, "delivery")
    store(refused_mappings, out + "/refused_mappings")
    flagged = store(rc.quarantine_reason(rc.sanitize_records(paged), good), out + "/flagged")
    rules = broadcast_if_small(mp.mapping_rules(good))
    targets = store(mp.map_contactable(flagged.filter(F.col("reason").isNull()).drop("reason"),
                                       rules, keep=("page_no", "record_identifier")),
                    out + "/staged")
    refused = (flagged.filter(F.col("reason").isNotNull())
               .select("source_key", "record_offset", "page_no", "record_identifier", "reason"))
    run_id = _next_run_id(spark, tables_dir)
    saved = delivery.deliver_to_table(spark, targets, out, run_id)
    outcomes = saved.unionByName(delivery.refused_outcomes(refused, run_id))
    outcomes.write.mode("overwrite").parquet(out + "/outcomes")
    return spark.read.parquet(out + "/outcomes")


# -- replay ---------------------------------------------------------------------------

def _replay(spark: SparkSession, tables_dir: str):
    return replay.run_replay(spark, _errors(spark, tables_dir), _records(spark, tables_dir),
                             _mappings(spark, tables_dir), _parents(spark, tables_dir),
                             fresh_path(spark, "replay"),
                             run_id=_next_run_id(spark, tables_dir))


def replay_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every unresolved error; one label per error."""
    return _replay(spark, tables_dir).labels


def replay_failed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every unresolved error and return the settled ledger."""
    return _replay(spark, tables_dir).ledger


def replay_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every unresolved error; the parents whose totals its saves raised."""
    return _replay(spark, tables_dir).raised


def replay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one bulk replay over every unresolved error."""
    return _replay(spark, tables_dir).summary
