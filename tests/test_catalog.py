"""Catalog listings: extraction, refresh and the incremental merge."""

import datetime as dt
import json

from recordflow import jobs
from tests.compare import diff_rows
from recordflow.sources import catalog

LISTING = "listing_id long, listed_at timestamp, http_status int, body string"
T = dt.datetime(2026, 1, 1)


def listings(spark, rows):
    return spark.createDataFrame(
        [(i + 1, T + dt.timedelta(days=i), status, body) for i, (status, body) in enumerate(rows)],
        LISTING)


def countries(*keys):
    return json.dumps({"countries": {k: k.lower() for k in keys}, "databases": {"old": "x"}})


def test_extract_ignores_failed_and_malformed_listings(spark):
    df = listings(spark, [(200, countries("AR", "BR")), (503, "upstream unavailable"),
                          (200, '{"databases": {"x": 1}}'), (200, '{"countries": ["AR"]}'),
                          (200, '{"countries": {"ar": 1, "ar": 2}}'),
                          (200, '{"countries": "{\\"XX\\": 1}"}'), (200, '[{"countries": {"YY": 1}}]'),
                          (200, '{"countries": {"Z": {"nested": [1, 2]}, "W": null}}')])
    got = sorted((r.listing_id, r.source_key) for r in catalog.extract_catalog(df).collect())
    assert got == [(1, "AR"), (1, "BR"), (5, "ar"), (8, "W"), (8, "Z")]


def test_sync_adds_restamps_and_keeps_vanished(spark):
    before = catalog.refresh_catalog(listings(spark, [(200, countries("A", "B"))]))
    new = spark.createDataFrame([(9, T + dt.timedelta(days=5), "B"), (9, T + dt.timedelta(days=5), "C")],
                                "listing_id long, listed_at timestamp, source_key string")
    got = {r.source_key: (r.listings, r.last_listed_at.day, r.in_latest, r.is_new)
           for r in catalog.sync_catalog(before, new).collect()}
    assert got == {"A": (1, 1, False, False), "B": (2, 6, True, False), "C": (1, 6, True, True)}


def test_sync_without_new_listing_changes_nothing(spark):
    before = catalog.refresh_catalog(listings(spark, [(200, countries("A"))]))
    none = before.sparkSession.createDataFrame(
        [], "listing_id long, listed_at timestamp, source_key string")
    rows = catalog.sync_catalog(before, none).collect()
    assert [(r.source_key, r.in_latest, r.is_new) for r in rows] == [("A", True, False)]


def test_sync_of_the_newest_listing_equals_a_full_refresh(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        synced = jobs.sync_catalog(spark, tables)
        full = jobs.refresh_catalog(spark, tables)
        assert not diff_rows(synced.drop("is_new").collect(), full.collect())
        newest = full.agg({"last_listed_at": "max"}).first()[0]
        first_seen_last = {r.source_key for r in full.collect() if r.first_listed_at == newest}
        assert {r.source_key for r in synced.filter("is_new").collect()} == first_seen_last
