"""The migration from feed pages against a walk from page to page, and retries of stopped sources."""

import datetime as dt
import json

import pytest

from recordflow import jobs
from recordflow.plans.feed_migration import run_feed_migration
from recordflow.plans.retry import retry_sources
from recordflow.sources.tables import read_table


DAY = dt.datetime(2026, 1, 1)
LEAD = '{"phone":"12345678","mail":"a@b.c"}'


def made_feed(spark, pages):
    """Pages of two records each, made up: ``(source, offset, status, body, days)``."""
    return spark.createDataFrame(
        [(s, o, 2, DAY + dt.timedelta(days=d), status, body, None) for s, o, status, body, d in pages],
        "source_key string, page_offset long, page_limit int, fetched_at timestamp, "
        "http_status int, body string, error string")


@pytest.fixture
def small(spark):
    mappings = spark.createDataFrame(
        [(i, s, "companies", c, "LeadResult", d, None) for i, (s, c, d) in enumerate(
            (s, c, d) for s in "ABCD" for c, d in (("phone", "phoneUnformatted"), ("mail", "email"),
                                                   ("x", "nowhere")))],
        "id long, source_key string, source_table string, source_column string, "
        "destination_domain string, destination_field string, additional_info_key string")
    parents = spark.createDataFrame([(7, "A", "a", 1, 0)], "parent_id long, source_key string, "
                                    "label string, status int, results_count long")
    return mappings, parents


def test_a_failed_source_leaves_the_others_alone(spark, small, tmp_path):
    mappings, parents = small
    pages = made_feed(spark, [
        ("A", 0, 200, LEAD * 2, 0), ("A", 2, 500, None, 0), ("A", 4, 200, LEAD * 2, 0),
        ("B", 0, 200, LEAD + '{"phone":', 0), ("B", 2, 200, LEAD, 0), ("B", 4, 200, LEAD, 0),
        ("C", 0, 500, None, 0), ("C", 0, 200, LEAD * 2, 1), ("E", 0, 200, LEAD, 0)])
    catalog = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "source_key string")

    def run():
        return run_feed_migration(spark, pages, catalog, mappings, parents, str(tmp_path), 5)

    result = run()
    got = sorted((r.source_key, -1 if r.record_offset is None else r.record_offset, r.outcome)
                 for r in result.records.collect())
    assert got == [("A", -1, "source_failed"), ("A", 0, "saved"), ("A", 1, "saved"),
                   ("B", 0, "saved"), ("B", 1, "rejected"), ("B", 2, "saved"),
                   ("C", 0, "saved"), ("C", 1, "saved")]
    ends = {r.source_key: (r.last_offset, r.status) for r in result.checkpoints.collect()}
    assert ends == {"A": (2, "failed"), "B": (3, "completed"), "C": (2, "running")}
    ledger = result.ledger.collect()
    assert {(r.source_key, r.record_offset) for r in ledger} == {("A", None), ("B", 1)}
    created = {r.source_key: r.parent_id for r in result.parents.collect()}
    assert created["A"] == 7 and len(set(created.values())) == 3
    assert spark.read.parquet(f"{tmp_path}/refused_mappings").count() == 4
    assert {r.id for r in run().ledger.collect()} == {r.id for r in ledger}
    assert run_feed_migration(spark, pages.limit(0), catalog, mappings, parents,
                              str(tmp_path / "none"), 5).records.count() == 0


def test_retry_goes_on_where_stopped_sources_stand(spark, small, tmp_path):
    mappings, parents = small
    lead = {"phone": "12345678", "mail": "a@b.c"}
    records = spark.createDataFrame(
        [("A", 0, DAY, lead), ("A", 5, DAY, lead), ("A", 5, DAY, lead), ("A", 8, DAY, {"phone": None}),
         ("B", 3, DAY, lead), ("C", 1, DAY, lead), ("a", 9, DAY, lead)],
        "source_key string, record_offset long, fetched_at timestamp, attrs map<string,string>")
    rows = [(1, 1, "A", 2, "failed", 0), (2, 1, "B", 9, "halted", 0), (3, 1, "C", 0, "failed", 0),
            (4, 2, "C", 1, "running", 1), (5, 2, "D", 4, "failed", 1)]
    checkpoints = spark.createDataFrame(
        [(i, run, s, None, o, status, DAY, DAY + dt.timedelta(days=d)) for i, run, s, o, status, d in rows],
        "id long, run_id long, source_key string, parent_id long, last_offset long, status string, "
        "created_at timestamp, updated_at timestamp")
    done = retry_sources(records, mappings, checkpoints, parents, str(tmp_path), 3).collect()
    assert sorted(tuple(r) for r in done) == [("A", 2, 1, 9), ("B", 9, 0, 9), ("D", 4, 0, 4)]
    stored = spark.read.parquet(f"{tmp_path}/checkpoints")
    kept = stored.where("run_id < 3").select(*checkpoints.columns)
    assert kept.exceptAll(checkpoints).isEmpty() and checkpoints.exceptAll(kept).isEmpty()
    new = {r.source_key: (r.last_offset, r.parent_id) for r in stored.where("run_id = 3").collect()}
    assert new == {"A": (9, 7), "B": (9, None), "D": (4, None)}
    target = spark.read.parquet(f"{tmp_path}/target").collect()
    assert [(r.source_key, r.record_offset, r.parent_id) for r in target] == [("A", 5, 7)]


def test_stored_sources_to_retry(spark, odd_dir):
    latest = {r.source_key: r for r in jobs.latest_checkpoints(spark, odd_dir).collect()}
    targets = jobs.build_target_records(spark, odd_dir).collect()
    records = read_table(spark, odd_dir, "lead_records").collect()
    want = {}
    for s, c in latest.items():
        if c.status in ("failed", "halted"):
            sent = sum(t.source_key == s and t.record_offset >= c.last_offset for t in targets)
            end = max([r.record_offset + 1 for r in records if r.source_key == s], default=0)
            want[s] = (c.last_offset, sent, max(end, c.last_offset))
    got = {r.source_key: (r.from_offset, r.sent, r.last_offset)
           for r in jobs.retry_sources(spark, odd_dir).collect()}
    assert got == want and want
