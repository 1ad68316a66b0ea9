"""Reading paged sources in parallel, in waves of page requests.

A source is read in ``limit``/``offset`` pages until a page comes back
shorter than its limit or fails; a failed page ends that source alone and
keeps its earlier pages. Rather than one request at a time, each wave
requests the next ``pages_per_wave`` pages of every source still open, all
in parallel; pages past a source's first short or failed page are dropped.
Each wave's responses are stored before the next wave is planned, so a
stopped scan keeps what it fetched, and the driver only ever sees the
one-row-per-source table of open sources.

``fetch`` is the caller's: a function from a DataFrame of requests
``(source_key, page_offset, page_limit)`` to responses
``(source_key, page_offset, page_limit, fetched_at, http_status, body,
error)``. :func:`http_fetch` turns a per-request Python function into one.
"""

from __future__ import annotations

from collections.abc import Callable
import re
from datetime import datetime, timezone

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.jsontext import count_objects_udf
from recordflow.operators._util import broadcast_if_small
from recordflow.sources.feed import PAGE_KEY, latest_pages

RESPONSE_SCHEMA = ("source_key string, page_offset bigint, page_limit int, fetched_at timestamp, "
                   "http_status int, body string, error string")

Fetch = Callable[[DataFrame], DataFrame]


def http_fetch(get_page: Callable[[str, int, int], tuple[int, str | None, str | None]]) -> Fetch:
    """Wrap ``get_page(source_key, offset, limit) -> (status, body, error)``.

    Requests run inside ``mapInPandas`` on the executors; an exception is
    recorded as a failed page of that source only.
    """
    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                try:
                    status, body, error = get_page(r.source_key, int(r.page_offset), int(r.page_limit))
                except Exception as exc:  # the page fails, the scan goes on
                    status, body, error = 0, None, f"source request failed: {exc}"
                rows.append((r.source_key, int(r.page_offset), int(r.page_limit),
                             datetime.now(timezone.utc), int(status), body, error))
            yield pd.DataFrame(rows, columns=["source_key", "page_offset", "page_limit",
                                              "fetched_at", "http_status", "body", "error"])

    def fetch(requests: DataFrame) -> DataFrame:
        return requests.mapInPandas(run, RESPONSE_SCHEMA)

    return fetch


OPEN_SCHEMA = "source_key string, next_offset bigint"


def _stored_waves(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the waves whose open-source table was committed under ``path``."""
    try:
        files = spark.read.schema(OPEN_SCHEMA).parquet(path).inputFiles()
    except AnalysisException:
        return []
    return sorted({int(m.group(1)) for f in files if (m := re.search(r"wave=(\d+)", f))})


def _first_stops(pages: DataFrame) -> DataFrame:
    """Per source, the first short or failed page (null if none) and the last page.

    Only the counts stored with the pages are read, not their bodies.
    """
    latest = latest_pages(pages.select(*PAGE_KEY, "page_limit", "fetched_at", "http_status",
                                       "row_count"))
    stops = (F.col("http_status") != 200) | (F.col("row_count") < F.col("page_limit"))
    return latest.groupBy("source_key").agg(
        F.min(F.when(stops, F.col("page_offset"))).alias("__stop"),
        F.max("page_offset").alias("__last"))


def paged_scan(spark: SparkSession, starts: DataFrame, fetch: Fetch, page_size: int,
               out_dir: str, pages_per_wave: int = 4, max_waves: int | None = None,
               wave_growth: int = 2) -> DataFrame:
    """Read every source from its ``start_offset`` until a short or failed page.

    ``starts`` holds ``(source_key, start_offset)``. Returns the kept pages,
    one row per page read, including the empty or failed one that ended a
    source. Each wave asks for ``wave_growth`` times as many pages of every open
    source as the one before, ``pages_per_wave`` at first, so a long source takes few waves
    and at most about as many requests past its end as it has pages. A wave's
    requests are dealt out to all cores. Called again with the same ``out_dir`` after a stop, the scan
    carries on after the last wave it stored instead of fetching again.
    """
    active = starts.select("source_key", F.col("start_offset").cast("long").alias("next_offset"))
    wave = 0
    stored = _stored_waves(spark, f"{out_dir}/open")
    if stored:
        wave = stored[-1] + 1
        active = spark.read.schema(OPEN_SCHEMA).parquet(f"{out_dir}/open/wave={stored[-1]}")
    while active.limit(1).count() > 0 and (max_waves is None or wave < max_waves):
        requests = active.select(
            "source_key",
            F.explode(F.sequence(F.lit(0), F.lit(pages_per_wave * wave_growth ** wave - 1))).alias("__k"),
            "next_offset")
        requests = requests.select(
            "source_key",
            (F.col("next_offset") + F.col("__k") * F.lit(page_size)).cast("long").alias("page_offset"),
            F.lit(page_size).cast("int").alias("page_limit"))
        # A given number of partitions is kept, however little each request weighs.
        requests = requests.repartition(4 * spark.sparkContext.defaultParallelism,
                                        "source_key", "page_offset")
        path = f"{out_dir}/pages/wave={wave}"
        row_count = F.when(F.col("http_status") != 200, 0).otherwise(count_objects_udf("body"))
        fetch(requests).select("source_key", "page_offset", "page_limit", "fetched_at",
                               "http_status", "body", "error", row_count.alias("row_count")) \
            .write.mode("overwrite").parquet(path)
        ends = _first_stops(spark.read.parquet(path))
        still_open = ends.filter(F.col("__stop").isNull()).select(
            "source_key", (F.col("__last") + F.lit(page_size)).cast("long").alias("next_offset"))
        open_path = f"{out_dir}/open/wave={wave}"
        still_open.write.mode("overwrite").parquet(open_path)
        active = spark.read.schema(OPEN_SCHEMA).parquet(open_path)
        wave += 1
    if wave == 0:
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    stored_pages = spark.read.parquet(f"{out_dir}/pages")
    stops = _first_stops(stored_pages).select("source_key", "__stop")
    pages = stored_pages.select("source_key", "page_offset", "page_limit", "fetched_at",
                                "http_status", "body", "error")
    return (pages.join(broadcast_if_small(stops), "source_key", "inner")
            .filter(F.col("__stop").isNull() | (F.col("page_offset") <= F.col("__stop")))
            .drop("__stop"))
