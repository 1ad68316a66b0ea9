"""Catalog listings: which sources exist.

A listing is a stored response of the source's catalog endpoint: a JSON body
whose ``countries`` object names the sources by its keys. Values of that
object and the obsolete ``databases`` object are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators._util import with_scalars
from recordflow.schema import COMPANY_TABLE


def _country_keys(body):
    """Distinct keys of the body's top-level ``countries`` object, or null.

    Parsed as a map of text, whatever the values: a ``countries`` that is a
    string, number or array parses to null, and a repeated key (which the
    variant parser would refuse) still names its source once.
    """
    parsed = F.from_json(body, "struct<countries: map<string, string>>")
    return F.array_distinct(F.map_keys(parsed["countries"]))


def _usable(listings: DataFrame) -> DataFrame:
    top_is_object = F.json_object_keys("body").isNotNull()
    return (listings
            .filter((F.col("http_status") == 200) & F.col("body").isNotNull() & top_is_object)
            .withColumn("__keys", _country_keys(F.col("body")))
            .filter(F.col("__keys").isNotNull()))


def extract_catalog(listings: DataFrame, source_table: str = COMPANY_TABLE) -> DataFrame:
    """One ``(listing_id, source_key, source_table)`` row per listed source."""
    return (_usable(listings)
            .select("listing_id", F.explode("__keys").alias("source_key"))
            .withColumn("source_table", F.lit(source_table)))


def refresh_catalog(listings: DataFrame, source_table: str = COMPANY_TABLE) -> DataFrame:
    """One row per source ever listed, with first/last sighting and latest presence.

    Listings are ordered by ``listed_at`` then ``listing_id``; a source that
    vanishes from later listings keeps its row with ``in_latest`` false.
    """
    usable = _usable(listings)
    latest = (usable.select(F.max_by("listing_id", F.struct("listed_at", "listing_id"))
                            .alias("latest_id")))
    keys = usable.select("listing_id", "listed_at", F.explode("__keys").alias("source_key"))
    per_source = keys.groupBy("source_key").agg(
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.count_distinct("listing_id").alias("listings"))
    in_latest = (keys.join(latest, F.col("listing_id") == F.col("latest_id"), "left_semi")
                 .select("source_key", F.lit(True).alias("in_latest")))
    return (per_source.join(in_latest, "source_key", "left")
            .select("source_key", F.lit(source_table).alias("source_table"),
                    "first_listed_at", "last_listed_at", "listings",
                    F.coalesce(F.col("in_latest"), F.lit(False)).alias("in_latest")))


def listed_sources(listings: DataFrame) -> DataFrame:
    """``(listing_id, listed_at, source_key)`` for every source a usable listing names."""
    return _usable(listings).select("listing_id", "listed_at",
                                    F.explode("__keys").alias("source_key"))


def sync_catalog(catalog: DataFrame, listed: DataFrame,
                 source_table: str = COMPANY_TABLE) -> DataFrame:
    """Merge the sources of newer listings into an existing catalog.

    ``catalog`` has the shape :func:`refresh_catalog` returns; ``listed`` holds
    ``(listing_id, listed_at, source_key)`` rows of listings newer than any in
    it (see :func:`listed_sources`). A source seen for the first time is added
    with ``is_new`` true; one seen again gets its last sighting and count
    moved on; one that vanished keeps its row. ``in_latest`` follows the
    newest of the new listings. With no new listing the catalog is returned
    unchanged (``is_new`` false everywhere).
    """
    newest = listed.agg(F.max_by("listing_id", F.struct("listed_at", "listing_id"))
                        .alias("__newest"))
    fresh = (with_scalars(listed, newest).groupBy("source_key")
             .agg(F.min("listed_at").alias("__first"), F.max("listed_at").alias("__last"),
                  F.count_distinct("listing_id").alias("__n"),
                  F.bool_or(F.col("listing_id") == F.col("__newest")).alias("__in_newest")))
    any_new = newest.select(F.col("__newest").isNotNull().alias("__any_new"))
    merged = with_scalars(catalog.join(fresh, "source_key", "full_outer"), any_new)
    known = F.col("first_listed_at").isNotNull()
    in_latest = F.when(F.col("__any_new"), F.coalesce(F.col("__in_newest"), F.lit(False))) \
        .otherwise(F.coalesce(F.col("in_latest"), F.lit(False)))
    return merged.select(
        "source_key", F.lit(source_table).alias("source_table"),
        F.least("first_listed_at", "__first").alias("first_listed_at"),
        F.greatest("last_listed_at", "__last").alias("last_listed_at"),
        (F.coalesce(F.col("listings"), F.lit(0)) + F.coalesce(F.col("__n"), F.lit(0)))
        .cast("long").alias("listings"),
        in_latest.alias("in_latest"),
        (~known).alias("is_new"))
