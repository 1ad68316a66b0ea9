"""Paged scans against an in-process fake source: ends, failures and resuming."""

import json

from pyspark.sql import functions as F

from recordflow.session import fresh_path
from recordflow.sources.paging import paged_scan
from tests.compare import moved_columns

# A made-up source: A has 7 records, B has 4 and then fails, C is empty.
SIZES = {"A": 7, "B": 4, "C": 0}
PAGE = 2


def fake_fetch(spark, tag):
    def fetch(requests):
        def body(src, off):
            n = max(0, min(PAGE, SIZES[src] - off))
            return "\n".join(json.dumps({"n": off + i, "tag": tag}) for i in range(n))
        rows = [(r.source_key, r.page_offset, r.page_limit,
                 500 if (r.source_key == "B" and r.page_offset >= 4) else 200,
                 body(r.source_key, r.page_offset)) for r in requests.collect()]
        df = spark.createDataFrame(rows, "source_key string, page_offset long, page_limit int, "
                                         "http_status int, body string")
        return df.select("source_key", "page_offset", "page_limit",
                         F.current_timestamp().alias("fetched_at"), "http_status",
                         F.when(F.col("http_status") == 200, F.col("body")).alias("body"),
                         F.when(F.col("http_status") != 200, F.lit("down")).alias("error"))
    return fetch


def starts(spark):
    return spark.createDataFrame([("A", 0), ("B", 0), ("C", 0)], "source_key string, start_offset long")


def test_scan_stops_at_short_or_failed_pages(spark):
    got = paged_scan(spark, starts(spark), fake_fetch(spark, "one"), PAGE,
                     fresh_path(spark, "scan-test"), pages_per_wave=2).collect()
    pages = sorted((r.source_key, r.page_offset, r.http_status) for r in got)
    assert pages == [("A", 0, 200), ("A", 2, 200), ("A", 4, 200), ("A", 6, 200),
                     ("B", 0, 200), ("B", 2, 200), ("B", 4, 500), ("C", 0, 200)]


def test_a_stopped_scan_resumes_without_fetching_again(spark):
    out = fresh_path(spark, "scan-test")
    paged_scan(spark, starts(spark), fake_fetch(spark, "first"), PAGE, out, pages_per_wave=1,
               max_waves=2, wave_growth=1)
    got = paged_scan(spark, starts(spark), fake_fetch(spark, "second"), PAGE, out,
                     pages_per_wave=1).collect()
    tags = {(r.source_key, r.page_offset): {json.loads(x)["tag"] for x in r.body.split("\n") if x}
            for r in got if r.body}
    assert tags[("A", 0)] == {"first"} and tags[("A", 2)] == {"first"}
    assert tags[("A", 4)] == {"second"}
    full = paged_scan(spark, starts(spark), fake_fetch(spark, "x"), PAGE,
                      fresh_path(spark, "scan-test"), pages_per_wave=1).collect()
    assert sorted((r.source_key, r.page_offset) for r in got) == \
        sorted((r.source_key, r.page_offset) for r in full)


def test_nothing_to_scan_gives_no_pages(spark):
    none = spark.createDataFrame([], "source_key string, start_offset long")
    assert paged_scan(spark, none, fake_fetch(spark, "x"), PAGE,
                      fresh_path(spark, "scan-test")).count() == 0


def test_waves_grow_and_their_requests_go_out_in_parallel(spark):
    """A made-up source of 300 full pages whose bodies name the task that asked for them."""
    def fetch(requests):
        full = F.col("page_offset") < 300
        return requests.select(
            "source_key", "page_offset", "page_limit", F.current_timestamp().alias("fetched_at"),
            F.lit(200).alias("http_status"),
            F.when(full, F.format_string('{"task": %d}', F.spark_partition_id())).otherwise("")
            .alias("body"), F.lit(None).cast("string").alias("error"))

    out = fresh_path(spark, "scan-test")
    start = spark.createDataFrame([("A", 0)], "source_key string, start_offset long")
    pages = paged_scan(spark, start, fetch, 1, out, pages_per_wave=4)
    assert pages.count() == 301
    waves = spark.read.parquet(f"{out}/pages").groupBy("wave").agg(
        F.count_distinct("body").alias("tasks"))
    got = {r.wave: r.tasks for r in waves.collect()}
    assert len(got) <= 7 and got[4] > 8


def test_fetched_bodies_stay_where_they_are_stored(spark):
    got = paged_scan(spark, starts(spark), fake_fetch(spark, "one"), PAGE,
                     fresh_path(spark, "scan-test"))
    assert "body" not in moved_columns(got)
