"""Ledger rows keep their identity and their positions over many partitions."""

import datetime as dt

from pyspark.sql import functions as F

from recordflow.operators import ledger as lg
from recordflow.sources.catalog import extract_catalog
from tests.compare import moved_columns

T = dt.datetime(2026, 1, 1)
OUTCOME = ("run_id long, source_key string, record_offset long, page_no long, saved boolean, "
           "target_id long, record_identifier string, message string, cause string, ts timestamp")


def test_every_row_gets_its_position_over_many_partitions(spark, tmp_path):
    n = 300_000
    errors = spark.range(n, numPartitions=40).select(
        F.pmod(F.col("id") * 7919, F.lit(n)).alias("id"), F.lit(1).cast("long").alias("run_id"),
        F.lit("S").alias("source_key"), F.col("id").alias("record_offset"),
        F.lit(False).alias("resolved"), F.lit(T).alias("created_at"))
    for name, rows in (("page", lg.page_errors(errors)), ("batch", lg.select_replay_batch(errors))):
        path = str(tmp_path / name)
        rows.write.parquet(path)
        got = spark.read.parquet(path)
        assert got.count() == n
        assert got.where("position <> id + 1").isEmpty()
    deep = [r.position for r in lg.page_errors(errors, limit=5, offset=200_000).collect()]
    assert sorted(deep) == list(range(200_001, 200_006))


def test_outcomes_that_differ_in_which_column_is_null_stay_apart(spark):
    rows = [(1, "S", None, 3, False, None, None, "m", None, T),
            (1, "S", 3, None, False, None, None, "m", None, T),
            (1, "S", 3, None, False, None, None, None, "m", T)]
    got = lg.dead_letter(spark.createDataFrame(rows + rows, OUTCOME)).collect()
    assert len(got) == 3 and len({r.id for r in got}) == 3


def test_catalog_bodies_may_start_with_white_space(spark):
    bodies = ['\n{"countries": {"A": 1}}', '\t {"countries": {"B": 1}}', '[{"countries": {"C": 1}}]', "\n"]
    listings = spark.createDataFrame([(i, T, 200, b) for i, b in enumerate(bodies)],
                                     "listing_id long, listed_at timestamp, http_status int, body string")
    assert {r.source_key for r in extract_catalog(listings).collect()} == {"A", "B"}


def test_identifier_drift_moves_no_attributes(spark):
    """A record fetched twice; only identifiers travel, and the later fetch counts."""
    errors = spark.createDataFrame([(1, "S", 7, "Old"), (2, "S", 8, "Gone"), (3, "S", None, "x")],
                                   "id long, source_key string, record_offset long, "
                                   "record_identifier string")
    records = spark.createDataFrame(
        [("S", 7, 1, {"name": "Old"}), ("S", 7, 2, {"name": "New"}), ("S", 9, 1, {"name": "Other"})],
        "source_key string, record_offset long, fetched_at long, attrs map<string,string>")
    drift = lg.identifier_drift(errors, records)
    assert {(r.id, r.found, r.current_identifier, r.drift) for r in drift.collect()} == {
        (1, True, "New", True), (2, False, None, True)}
    assert "attrs" not in moved_columns(drift)
