"""Checkpoints, outcomes, parents and reports on small hand-made tables."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from recordflow.operators import ledger as lg
from recordflow.operators import progress as pg
from recordflow.operators import reports as rp
from recordflow.operators._util import running_total

CP = ("id long, run_id long, source_key string, parent_id long, last_offset long, "
      "status string, created_at timestamp, updated_at timestamp")
OUT = ("run_id long, source_key string, record_offset long, page_no long, saved boolean, "
       "target_id long, record_identifier string, message string, cause string, ts timestamp")
ERR = ("id long, run_id long, source_key string, record_offset long, record_identifier string, "
       "error_reason string, resolved boolean, created_at timestamp")
PAR = "parent_id long, source_key string, label string, status int, results_count long"
T = dt.datetime(2026, 1, 5, 9, 10)


def test_later_update_beats_higher_id(spark):
    cps = spark.createDataFrame([(1, 1, "S", None, 10, "running", T, T + dt.timedelta(days=1)),
                                 (2, 2, "S", None, 20, "running", T, T)], CP)
    assert pg.latest_checkpoints(cps).first().id == 1


def test_new_run_carries_offset_and_parent(spark):
    cps = spark.createDataFrame([(1, 1, "S", 777, 500, "completed", T, T)], CP)
    srcs = spark.createDataFrame([("S",), ("N",)], "source_key string")
    got = {r.source_key: (r.last_offset, r.parent_id, r.status)
           for r in pg.seed_checkpoints(cps, srcs, 2).collect()}
    assert got == {"S": (500, 777, "pending"), "N": (0, None, "pending")}


def outcome(src, off, page, saved, ts=T):
    return (1, src, off, page, saved, 1 if saved else None, None, None if saved else "m", None, ts)


def test_parent_progress_pages(spark):
    outs = spark.createDataFrame([outcome("S", 0, 0, True), outcome("S", 1, 0, True),
                                  outcome("S", 2, 1, True), outcome("E", 0, 0, False)], OUT)
    pars = spark.createDataFrame([(7, "S", "x", 1, 0), (8, "E", "y", 1, 0)], PAR)
    got = {(r.source_key, r.page_no): (r.status, r.total)
           for r in pg.parent_progress(outs, pars).collect()}
    assert got == {("S", 0): (1, 2), ("S", 1): (2, 3), ("E", 0): (3, 0)}


def test_running_total_matches_window(spark):
    rnd = random.Random(7)
    rows = [(k, i, rnd.randint(0, 5)) for k in ("a", "b", "c") for i in range(0, 300, rnd.randint(1, 3))]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    fast = running_total(df, "k", "o", "v", "cum", block=16)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    slow = df.withColumn("cum", F.sum("v").over(w))
    assert sorted(fast.collect()) == sorted(slow.select(*fast.columns).collect())


def test_run_summary_status(spark):
    outs = spark.createDataFrame([outcome("S", 0, 0, True), outcome("S", 1, 0, False),
                                  outcome("S", 1, 0, False), (1, "F", None, None, False, None,
                                                              None, "down", None, T)], OUT)
    got = {r.source_key: (r.saved_count, r.failed_count, r.status)
           for r in pg.run_summary(outs).collect()}
    assert got == {"S": (1, 1, "completed"), "F": (0, 0, "failed")}


def errors(spark, stamps, resolved=None):
    return spark.createDataFrame(
        [(i + 1, 1, "S", i, None, "r", bool(resolved and i in resolved), t)
         for i, t in enumerate(stamps)], ERR)


def test_hourly_share_whole_ledger_and_one_day(spark):
    d = dt.datetime(2026, 1, 5)
    e = errors(spark, [d.replace(hour=9, minute=10), d.replace(hour=9, minute=40),
                       d.replace(hour=14), d + dt.timedelta(days=1)], resolved={0})
    got = [(str(r.day), r.hour, r["count"], r.percentage) for r in rp.hourly_error_share(e).collect()]
    assert got == [("2026-01-06", "00", 1, 25.0), ("2026-01-05", "14", 1, 25.0),
                   ("2026-01-05", "09", 2, 50.0)]
    e3 = errors(spark, [d.replace(hour=9, minute=10), d.replace(hour=9, minute=40),
                        d.replace(hour=14)])
    got = [(r.hour, r.percentage) for r in rp.hourly_error_share(e3, day="2026-01-05").collect()]
    assert got == [("14", 33.3), ("09", 66.7)]
    assert rp.hourly_error_share(e3, day="2026-13-99").count() == 0


def test_percentage_rounds_in_binary(spark):
    e = errors(spark, [T] * 23 + [T + dt.timedelta(hours=1)] * 57)
    got = {r.hour: r.percentage for r in rp.hourly_error_share(e).collect()}
    assert got["09"] == 28.7


def test_saved_vs_error_and_weeks(spark):
    day = dt.datetime
    outs = spark.createDataFrame(
        [outcome("S", 1, 0, True, day(2025, 12, 29)),
         outcome("S", 2, 0, True, day(2025, 12, 31)), outcome("S", 3, 0, True, day(2025, 12, 31)),
         *[outcome("S", 10 + i, 0, True, day(2026, 1, 4)) for i in range(4)]], OUT)
    e = errors(spark, [day(2025, 12, 31)] + [day(2026, 1, 1)] * 3)
    daily = rp.saved_vs_error(rp.daily_saved_counts(outs), rp.daily_error_counts(e))
    assert [(str(r.period), r.saved, r.error) for r in daily.collect()] == [
        ("2025-12-29", 1, 0), ("2025-12-31", 2, 1), ("2026-01-01", 0, 3), ("2026-01-04", 4, 0)]
    weeks = rp.weekly_rollup(daily).collect()
    assert [(str(r.period), r.saved, r.error) for r in weeks] == [("2025-12-29", 7, 4)]
    assert rp.recent_buckets(daily, 0).count() == 0
    assert [str(r.period) for r in rp.recent_buckets(daily, 2).collect()] == ["2026-01-01",
                                                                             "2026-01-04"]


def test_replay_batch_blocks(spark):
    e = errors(spark, [T + dt.timedelta(seconds=i) for i in range(250)])
    capped = lg.select_replay_batch(e, cap=200)
    assert capped.count() == 200 and capped.agg(F.max("block")).first()[0] == 10
    small = lg.select_replay_batch(errors(spark, [T] * 25))
    assert small.agg(F.max("block")).first()[0] == 2
    whole = lg.select_replay_batch(e).orderBy("position").collect()
    assert [r.position for r in whole] == list(range(1, 251))
    assert [r.id for r in whole] == list(range(1, 251))


def test_page_errors_offset_without_limit_and_past_end(spark):
    e = errors(spark, [T] * 30)
    rest = lg.page_errors(e, offset=25).orderBy("id").collect()
    assert [r.position for r in rest] == [26, 27, 28, 29, 30] and rest[0].total == 30
    assert lg.page_errors(e, limit=10, offset=40).count() == 0


def test_settle_resolves_and_rewrites(spark):
    e = spark.createDataFrame([(1, 1, "S", 0, "A", "old", False, T),
                               (2, 1, "S", 1, "B", "old", False, T),
                               (3, 1, "S", None, None, "src", False, T)], ERR)
    later = T + dt.timedelta(hours=1)
    outs = spark.createDataFrame([outcome("S", 0, 0, True, later),
                                  (1, "S", 1, 0, False, None, None, "again", "boom", later)], OUT)
    got = {r.id: (r.resolved, r.error_reason) for r in lg.settle_errors(e, outs).collect()}
    assert got == {1: (True, "old"), 2: (False, "again: boom"), 3: (False, "src")}


def test_advance_stops_at_the_first_page_not_fully_attempted(spark):
    pages = spark.createDataFrame(
        [("S", 0, 50, False), ("S", 50, 50, False), ("S", 100, 20, True), ("F", 0, 50, False)],
        "source_key string, page_offset long, row_count long, is_last boolean")
    cps = spark.createDataFrame([(1, 1, "S", None, 0, "running", T, T),
                                 (2, 2, "S", None, 0, "running", T, T),
                                 (3, 2, "F", None, 0, "running", T, T)], CP)
    run1 = [(1, "S", o, o // 50, True, o, None, None, None, T) for o in range(100) if o != 77]
    run2 = [(2, "S", o, o // 50, o % 2 == 0, None, None, "m", None, T) for o in range(120)]
    fail = [(2, "F", None, None, False, None, None, "down", None, T)]
    outs = spark.createDataFrame(run1 + run2 + fail, OUT)
    got = {r.id: (r.last_offset, r.status) for r in pg.advance_checkpoints(cps, outs, pages).collect()}
    assert got == {1: (50, "running"), 2: (120, "completed"), 3: (0, "failed")}


def test_advance_never_passes_a_missing_page_nor_touches_other_runs(spark):
    # Page 50 of S failed, so it is not among the pages; H starts amid a page.
    pages = spark.createDataFrame(
        [("S", 0, 50, False), ("S", 100, 50, False), ("H", 0, 50, False), ("H", 50, 10, True)],
        "source_key string, page_offset long, row_count long, is_last boolean")
    cps = spark.createDataFrame([(1, 2, "S", None, 0, "running", T, T),
                                 (2, 2, "H", None, 20, "halted", T, T),
                                 (3, 1, "S", None, 50, "halted", T, T),
                                 (4, 1, "H", None, 60, "completed", T, T),
                                 (5, 2, "N", None, 7, "pending", T, T)], CP)
    outs = [(run, s, o, 0, True, o, None, None, None, T) for run in (1, 2)
            for s, offsets in (("S", [*range(50), *range(100, 150)]), ("H", range(20, 60)))
            for o in offsets]
    run = lambda checkpoints, **kw: {
        r.id: (r.last_offset, r.status)
        for r in pg.advance_checkpoints(checkpoints, spark.createDataFrame(outs, OUT), pages, **kw)
        .collect()}
    want = {1: (50, "running"), 2: (60, "completed"), 3: (50, "halted"), 4: (60, "completed"),
            5: (7, "pending")}
    assert run(cps, run_id=2) == want
    assert run(cps.filter("id = 3")) == {3: (50, "halted")}  # page 50 was never read


def test_status_report_is_empty_without_a_run(spark):
    runs = spark.createDataFrame([], "id long, status string, started_at timestamp, "
                                     "updated_at timestamp")
    cps = spark.createDataFrame([(1, 1, "S", None, 10, "failed", T, T)], CP)
    errs = errors(spark, [T])
    assert pg.status_report(runs, cps, errs).count() == 0
    runs = spark.createDataFrame([(1, "completed", T, T), (2, "paused", T, T)],
                                 "id long, status string, started_at timestamp, updated_at timestamp")
    row = pg.status_report(runs, cps, errs).first()
    assert (row.run_id, row.run_status, row.retryable, row.unresolved_errors,
            row.total_unresolved) == (2, "paused", True, 1, 1)


def test_recent_buckets_keep_the_latest_existing_periods(spark):
    d = dt.date
    daily = spark.createDataFrame([(d(2026, 1, i), i, 0) for i in (1, 3, 4, 9)],
                                  "period date, saved long, error long")
    got = [r.period.day for r in rp.recent_buckets(daily, 2).collect()]
    assert got == [4, 9]
    assert rp.recent_buckets(daily, 0).count() == 0
    assert rp.recent_buckets(daily, -3).count() == 0
    assert rp.recent_buckets(daily, 10).count() == 4
