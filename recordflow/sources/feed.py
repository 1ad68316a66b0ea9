"""Paged JSON feeds: stored page responses split into records.

A feed page is one ``limit``/``offset`` request of a source:
``(source_key, page_offset, page_limit, fetched_at, http_status, body, error)``.
Only a page *shorter* than its limit ends a source; a failed page ends that
source alone. Bodies are split into top-level objects by a Python UDF (the
only Python in these plans); parsing, typing and text conversion are Spark's
own variant functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.jsontext import (count_objects_udf, json_type, object_text_map,
                                           split_objects_udf, variant_text)
from recordflow.operators._util import broadcast_if_small

PAGE_KEY = ["source_key", "page_offset"]


def latest_pages(pages: DataFrame, successful_only: bool = False) -> DataFrame:
    """One row per ``(source_key, page_offset)``: the latest fetch of the page."""
    p = pages
    if successful_only:
        p = p.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    cols = [c for c in p.columns if c not in PAGE_KEY]
    # A ranked window moves and sorts each body once; an aggregate would sort them twice.
    newest = Window.partitionBy(*PAGE_KEY).orderBy(F.col("fetched_at").desc())
    return (p.withColumn("__rank", F.row_number().over(newest)).filter(F.col("__rank") == 1)
            .select(*PAGE_KEY, *cols))


def single_fetches(pages: DataFrame) -> DataFrame:
    """Each page once, with its latest fetch, moving only pages that were fetched again.

    Most pages are fetched once; they stay where they are, bodies and all. Of
    several fetches at the same time the one with the lowest status counts.
    """
    repeated = broadcast_if_small(pages.groupBy(*PAGE_KEY).count().where("count > 1")
                                  .select(*PAGE_KEY))
    newest = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("fetched_at"), "http_status",
                                                   F.xxhash64("body"))
    again = (pages.join(repeated, PAGE_KEY, "left_semi")
             .withColumn("__rank", F.row_number().over(newest)).where("__rank = 1").drop("__rank"))
    return pages.join(repeated, PAGE_KEY, "left_anti").unionByName(again)


def split_pages(pages: DataFrame) -> DataFrame:
    """One row per top-level object of each page body, numbered from 0."""
    return pages.select(
        "source_key", "page_offset",
        F.posexplode(split_objects_udf(F.col("body"))).alias("n", "obj"))


def parse_objects(objects: DataFrame) -> DataFrame:
    """Parse split objects; ``v`` is null for invalid JSON or repeated keys."""
    return objects.withColumn("v", F.try_parse_json(F.col("obj")))


def ingest_feed_pages(pages: DataFrame) -> DataFrame:
    """Split successful page bodies into records with offsets, values or rejects.

    ``valid`` is false for an object that does not parse, has a repeated key
    or is cut off; its ``attrs`` are then null but its offset is kept.
    """
    parsed = parse_objects(split_pages(latest_pages(pages, successful_only=True)))
    valid = F.col("v").isNotNull()
    return parsed.select(
        "source_key", "page_offset",
        (F.col("page_offset") + F.col("n")).cast("long").alias("record_offset"),
        valid.alias("valid"),
        F.when(valid, object_text_map(F.col("v"))).alias("attrs"))


def stringify_values(pages: DataFrame) -> DataFrame:
    """One row per non-null top-level value of every valid feed object.

    Strings keep their text, numbers take their shortest form, booleans are
    ``true``/``false`` and nested values compact JSON; ``json_type`` names the
    JSON type.
    """
    parsed = parse_objects(split_pages(latest_pages(pages, successful_only=True)))
    cells = parsed.filter(F.col("v").isNotNull()).select(
        "source_key", (F.col("page_offset") + F.col("n")).cast("long").alias("record_offset"),
        F.explode(F.col("v").try_cast("map<string,variant>")).alias("source_column", "x"))
    return (cells.select("source_key", "record_offset", "source_column",
                         json_type(F.col("x")).alias("json_type"),
                         variant_text(F.col("x")).alias("value"))
            .filter(F.col("json_type").isNotNull()))


def page_object_counts(pages: DataFrame) -> DataFrame:
    """Latest fetch of every page with its object count and failure flag."""
    latest = latest_pages(pages)
    failed = F.col("http_status") != 200
    n = F.when(failed, F.lit(0)).otherwise(count_objects_udf(F.col("body")))
    return latest.select(*PAGE_KEY, "page_limit", failed.alias("failed"),
                         n.cast("long").alias("row_count"))


def feed_page_status(pages: DataFrame) -> DataFrame:
    """Per source, how far its feed was read and how it ended.

    Pages are taken in offset order; reading stops at the first failed page
    or the first page with fewer objects than its limit. ``end_state`` is
    ``failed``, ``short_page`` or ``open``. Each source is summarised with
    aggregates (first stop, then counts up to it), never a per-source sort.
    """
    return feed_ends(page_object_counts(pages)).drop("stop_offset")


def feed_ends(counted: DataFrame) -> DataFrame:
    """:func:`feed_page_status` of counted pages, with the offset of the page that ended each feed.

    ``counted`` has one row per page (see :func:`page_object_counts`);
    ``stop_offset`` is null for a feed that is still open.
    """
    stops = F.col("failed") | (F.col("row_count") < F.col("page_limit"))
    first_stop = counted.groupBy("source_key").agg(
        F.min(F.when(stops, F.col("page_offset"))).alias("__stop"))
    read = (counted.join(first_stop, "source_key", "inner")
            .filter(F.col("__stop").isNull() | (F.col("page_offset") <= F.col("__stop"))))
    per = read.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("pages_read"),
        F.sum("row_count").cast("long").alias("records"),
        F.max_by(F.struct("page_offset", "page_limit", "row_count", "failed"), "page_offset")
        .alias("__last"),
        F.max("__stop").alias("__stop"))
    last = F.col("__last")
    state = (F.when(F.col("__stop").isNull(), F.lit("open"))
             .when(last["failed"], F.lit("failed"))
             .otherwise(F.lit("short_page")))
    nxt = F.when(F.col("__stop").isNull(), last["page_offset"] + last["page_limit"]) \
        .otherwise(last["page_offset"] + last["row_count"])
    return per.select("source_key", "pages_read", "records", state.alias("end_state"),
                      nxt.cast("long").alias("next_offset"), F.col("__stop").alias("stop_offset"))


def failed_at_start(pages: DataFrame) -> DataFrame:
    """Sources whose feed failed before any record was read.

    That is a feed whose first page (lowest offset, latest fetch) failed:
    :func:`feed_page_status` would report one page read and ``failed``. Only
    statuses are needed, so no body is split.
    """
    first = (latest_pages(pages.select(*PAGE_KEY, "fetched_at", "http_status"))
             .groupBy("source_key")
             .agg(F.min_by("http_status", "page_offset").alias("__status")))
    return first.filter(F.col("__status") != 200).select("source_key")


def feed_pages_for_progress(pages: DataFrame) -> DataFrame:
    """Pages in the form checkpoint advancing needs.

    ``(source_key, page_offset, row_count, is_last)``: successful pages only,
    ``is_last`` for a page shorter than its limit.
    """
    counted = page_object_counts(pages).filter(~F.col("failed"))
    return counted.select(*PAGE_KEY, "row_count",
                          (F.col("row_count") < F.col("page_limit")).alias("is_last"))
