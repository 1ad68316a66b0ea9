"""Migrating straight from stored feed pages, in one pass over the pages that count.

A feed is read page by page until one fails or is shorter than its limit, so what
stands on later pages doesn't belong to it. Where each feed ends is worked out
first, from page statuses and object counts alone. Only the pages before that are
parsed; one pass cleanses and maps their objects and tells records to save from
objects to reject. A source that fails keeps the records of its earlier pages and
leaves the other sources alone.

Everything goes to folders under ``out_dir`` that belong to the run and are
overwritten as a whole, and times come from the pages, so a run that is started
again writes the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.jsontext import count_objects_udf, object_text_map
from recordflow.operators import mapping as mp
from recordflow.operators._util import broadcast_if_small
from recordflow.operators.ledger import ledger_rows
from recordflow.operators.progress import attach_parents
from recordflow.operators.records import sanitize_records
from recordflow.schema import TARGET_FIELDS
from recordflow.sources import feed
from recordflow.sources.tables import store


@dataclass
class FeedMigration:
    """``records`` holds an ``outcome`` per row: ``saved``, ``rejected`` or ``source_failed``."""

    records: DataFrame
    ledger: DataFrame
    checkpoints: DataFrame
    parents: DataFrame


def count_pages(pages: DataFrame) -> DataFrame:
    """Key, limit, object count and failure of each page a reader could get to.

    Pages behind a source's first failure are left out by their status, before
    any body is looked at.
    """
    failure = (pages.where("http_status <> 200").groupBy("source_key")
               .agg(F.min("page_offset").alias("__failure")))
    return (pages.join(broadcast_if_small(failure), "source_key", "left")
            .where("__failure is null or page_offset <= __failure")
            .select(*feed.PAGE_KEY, "page_limit", "fetched_at", "http_status", "error",
                    (F.col("http_status") != 200).alias("failed"),
                    F.when(F.col("http_status") == 200, count_objects_udf("body")).otherwise(0)
                    .cast("long").alias("row_count")))


def run_feed_migration(spark: SparkSession, pages: DataFrame, catalog: DataFrame,
                       mappings: DataFrame, parents: DataFrame, out_dir: str,
                       run_id: int) -> FeedMigration:
    """Migrate the records of all ``catalog`` sources from their feed pages.

    Stored under ``out_dir``, each in a folder of the run: ``records`` (one part
    for each outcome), ``ledger`` (a row per rejected object, and one without
    offset per failed source), ``checkpoints`` (``completed``, ``failed`` or
    ``running``), ``parents`` (with those created) and ``refused_mappings``, whose
    field the target lacks. Sources without pages leave no trace.
    """
    def path(name: str) -> str:
        return f"{out_dir}/{name}/run_id={run_id}"

    good, refused = mp.usable_mappings(mappings)
    store(refused, path("refused_mappings"))
    rules = broadcast_if_small(mp.mapping_rules(good))
    listed = broadcast_if_small(catalog.select("source_key").distinct())
    fetched = feed.single_fetches(pages.join(listed, "source_key", "left_semi"))

    counted = store(count_pages(fetched), path("pages"))
    ends = store(feed.feed_ends(counted), path("feed_ends"))
    attached = broadcast_if_small(store(attach_parents(ends.where("records > 0"), parents),
                                        path("attached")))
    parent = attached.select("source_key", "parent_id")

    # What ended each feed is known now: later pages never reach the parser.
    last = broadcast_if_small(ends.select("source_key", "stop_offset"))
    read = (fetched.where("http_status = 200").join(last, "source_key")
            .where("stop_offset is null or page_offset <= stop_offset"))
    objects = feed.parse_objects(read.select(
        "source_key", "page_offset", "fetched_at",
        F.posexplode(feed.split_objects_udf("body")).alias("n", "obj")))
    parsed = objects.select(
        "source_key", (F.col("page_offset") + F.col("n")).cast("long").alias("record_offset"),
        "fetched_at", F.col("v").isNotNull().alias("valid"),
        F.when(F.col("v").isNotNull(), object_text_map(F.col("v"))).alias("attrs"))
    routed = (mp.route_records(sanitize_records(parsed), rules, keep=("fetched_at",))
              .join(parent, "source_key", "left")
              .withColumn("parent_id", F.when(F.col("outcome") == "saved", F.col("parent_id"))))
    failures = (counted.where("failed").join(last, "source_key").where("page_offset = stop_offset")
                .select("source_key", F.lit("source_failed").alias("outcome"), "fetched_at",
                        F.coalesce("error", F.concat(F.lit("HTTP "), F.col("http_status")))
                        .alias("cause")))
    records = store(routed.unionByName(failures, allowMissingColumns=True), path("records"),
                    ("outcome",))

    of_source = F.col("outcome") == "source_failed"
    failed = records.where("outcome <> 'saved'").select(
        F.lit(run_id).cast("long").alias("run_id"), "source_key", "record_offset",
        F.lit(None).cast("string").alias("record_identifier"),
        F.when(of_source, "Source could not be read").otherwise("Record not readable").alias("message"),
        F.when(of_source, F.col("cause")).otherwise("not a valid JSON object").alias("cause"),
        F.col("fetched_at").alias("ts"))
    ledger = store(ledger_rows(failed), path("ledger"))

    status = (F.when(F.col("end_state") == "short_page", "completed")
              .when(F.col("end_state") == "failed", "failed").otherwise("running"))
    checkpoints = store(ends.join(parent, "source_key", "left").select(
        F.lit(run_id).cast("long").alias("run_id"), "source_key", "parent_id",
        F.col("next_offset").alias("last_offset"), status.alias("status")), path("checkpoints"))

    columns = ["parent_id", "source_key", "label", "status", "results_count"]
    all_parents = store(parents.select(*columns).unionByName(
        attached.where("created").select(*columns)), path("parents"))
    return FeedMigration(
        records.select("source_key", "record_offset", "outcome", "parent_id", *TARGET_FIELDS),
        ledger, checkpoints, all_parents)
