"""The migration run: what it sends, and that a restart or a next run sends nothing twice."""

from pyspark.sql import functions as F

from recordflow import jobs
from tests.compare import diff_rows
from recordflow.operators import progress as pg
from recordflow.plans import deliver, migrate
from recordflow.schema import TARGET_FIELDS
from recordflow.session import fresh_path


def test_migration_sends_resumed_contactable_targets(spark, sf_dir):
    listed = {r.source_key for r in jobs.refresh_catalog(spark, sf_dir).collect()}
    mapped = {r.source_key for r in jobs._mappings(spark, sf_dir).select("source_key").collect()}
    start = {r.source_key: r.last_offset for r in jobs.latest_checkpoints(spark, sf_dir).collect()}
    parent = {r.source_key: r.parent_id for r in jobs.attach_parents(spark, sf_dir).collect()}
    want = [(parent.get(r.source_key), *r)
            for r in jobs.build_target_records(spark, sf_dir).collect()
            if r.source_key in listed and r.source_key in mapped
            and r.record_offset >= start.get(r.source_key, 0)]
    got = jobs.migrate_leads(spark, sf_dir).select(
        "parent_id", "source_key", "record_offset", *TARGET_FIELDS).collect()
    assert not diff_rows(got, want), diff_rows(got, want)


def _run(spark, sf_dir, out_dir, run_id, checkpoints=None):
    return migrate.run_migration(
        spark, jobs._records(spark, sf_dir), jobs._mappings(spark, sf_dir),
        checkpoints if checkpoints is not None else jobs._checkpoints(spark, sf_dir),
        jobs._parents(spark, sf_dir), jobs._catalog(spark, sf_dir), out_dir=out_dir,
        run_id=run_id, now="2026-03-01 00:00:00")


def test_restart_writes_the_same_rows_once(spark, sf_dir):
    out = fresh_path(spark, "migration-test")
    first = _run(spark, sf_dir, out, 13)
    first_rows = first.targets.collect()
    again = _run(spark, sf_dir, out, 13)
    assert not diff_rows(again.targets.collect(), first_rows)
    keys = again.outcomes.groupBy("source_key", "record_offset").count()
    assert keys.filter("count > 1").count() == 0
    saved = again.outcomes.filter("saved").count()
    assert saved == len(first_rows)


def test_next_run_resumes_past_what_was_sent(spark, sf_dir):
    out = fresh_path(spark, "migration-test")
    first = _run(spark, sf_dir, out, 13)
    sent = {(r.source_key, r.record_offset) for r in first.targets.collect()}
    nxt = _run(spark, sf_dir, fresh_path(spark, "migration-test"), 14, first.checkpoints)
    assert not sent & {(r.source_key, r.record_offset) for r in nxt.targets.collect()}
    latest = {r.source_key: r.last_offset
              for r in pg.latest_checkpoints(first.checkpoints).collect()}
    for src, off in sent:
        assert latest[src] > off
    # the checkpoint also moves past records that were read but not sent
    mapped = {r.source_key for r in jobs._mappings(spark, sf_dir).select("source_key").collect()}
    for r in jobs.resume_records(spark, sf_dir).collect():
        if r.source_key in mapped:
            assert latest[r.source_key] > r.record_offset


def _send_even_offsets(pdf):
    """A made-up target that accepts records at even offsets and rejects the rest."""
    import pandas as pd

    ok = pdf["record_offset"] % 2 == 0
    return pd.DataFrame({
        "source_key": pdf["source_key"], "record_offset": pdf["record_offset"], "saved": ok,
        "target_id": pd.array([o + 1000 if k else None for o, k in zip(pdf["record_offset"], ok)],
                              dtype="Int64"),
        "message": [None if k else "rejected" for k in ok],
        "cause": [None if k else "odd offset" for k in ok]})


def _send_down(pdf):
    raise ConnectionError("target unreachable")


def test_external_rejections_fail_their_records_only(spark, sf_dir):
    out = fresh_path(spark, "migration-test")
    result = migrate.run_migration(
        spark, jobs._records(spark, sf_dir), jobs._mappings(spark, sf_dir),
        jobs._checkpoints(spark, sf_dir), jobs._parents(spark, sf_dir),
        jobs._catalog(spark, sf_dir), out_dir=out, run_id=13, send=_send_even_offsets)
    staged = spark.read.parquet(f"{out}/staged/run_id=13").collect()
    outcomes = {(r.source_key, r.record_offset): r for r in result.outcomes.collect()}
    assert outcomes.keys() == {(r.source_key, r.record_offset) for r in staged}
    for (src, off), r in outcomes.items():
        assert r.saved == (off % 2 == 0)
        assert r.target_id == (off + 1000 if off % 2 == 0 else None)
    failed = {(r.source_key, r.record_offset) for r in result.ledger.collect()}
    assert failed == {k for k, r in outcomes.items() if not r.saved}
    assert {r.error_reason for r in result.ledger.collect()} <= {"rejected: odd offset"}
    sent = {(r.source_key, r.record_offset) for r in result.targets.collect()}
    assert sent == {k for k, r in outcomes.items() if r.saved}


def test_a_failing_target_fails_every_record_and_stops_nothing(spark, sf_dir):
    out = fresh_path(spark, "migration-test")
    result = migrate.run_migration(
        spark, jobs._records(spark, sf_dir), jobs._mappings(spark, sf_dir),
        jobs._checkpoints(spark, sf_dir), jobs._parents(spark, sf_dir),
        jobs._catalog(spark, sf_dir), out_dir=out, run_id=13, send=_send_down)
    rows = result.outcomes.collect()
    assert rows and not any(r.saved for r in rows)
    assert all("target unreachable" in r.cause for r in rows)
    assert result.ledger.count() == len(rows)


def _first_two_of_four(spark, send):
    targets = spark.createDataFrame(
        [("S", o, 0, f"r{o}", "x") for o in range(4)],
        "source_key string, record_offset long, page_no long, record_identifier string, name string")
    rows = deliver.deliver_with_send(targets, send, 1).collect()
    assert len(rows) == 4
    return {r.record_offset: (r.saved, r.message, r.cause) for r in rows}


def test_every_record_sent_ends_with_one_outcome(spark):
    # Made-up targets: one answers only some records, one breaks amid a batch.
    def silent(pdf):
        return _send_even_offsets(pdf[pdf["record_offset"] < 2])

    def breaks(pdf):
        if (pdf["record_offset"] == 2).any():
            raise ValueError("x" * 2000)
        return _send_even_offsets(pdf)

    got = _first_two_of_four(spark, silent)
    assert got[0][0] and got[1] == (False, "rejected", "odd offset")
    assert got[2] == got[3] == (False, "No answer from the target", None)
    got = _first_two_of_four(spark, breaks)
    assert got[0][0] and got[2] == (False, "Target request failed", "x" * 2000)
    assert got[3] == (False, "rejected", "odd offset")


def _send_nothing_saved_before(pdf):
    """A made-up target that refuses to get an even offset again."""
    return _send_even_offsets(pdf[pdf["record_offset"] % 2 == 1])


def test_a_rerun_sends_only_what_is_not_saved(spark, odd_dir):
    out = fresh_path(spark, "migration-test")
    args = (spark, jobs._records(spark, odd_dir), jobs._mappings(spark, odd_dir),
            jobs._checkpoints(spark, odd_dir), jobs._parents(spark, odd_dir),
            jobs._catalog(spark, odd_dir))
    first = migrate.run_migration(*args, out_dir=out, run_id=13, send=_send_even_offsets)
    saved = {(r.source_key, r.record_offset) for r in first.outcomes.filter("saved").collect()}
    total = first.outcomes.count()
    again = migrate.run_migration(*args, out_dir=out, run_id=13, send=_send_nothing_saved_before)
    assert {(r.source_key, r.record_offset) for r in again.outcomes.filter("saved").collect()} == saved
    assert again.outcomes.count() == total


def test_a_rerun_without_a_sources_mappings_keeps_none_of_its_targets(spark, odd_dir):
    out, mappings = fresh_path(spark, "migration-test"), jobs._mappings(spark, odd_dir)
    run = lambda mappings, **kw: migrate.run_migration(
        spark, jobs._records(spark, odd_dir), mappings, jobs._checkpoints(spark, odd_dir),
        jobs._parents(spark, odd_dir), jobs._catalog(spark, odd_dir), out_dir=out, run_id=13, **kw)
    source = run(mappings).targets.first().source_key
    rerun = run(mappings.filter(F.col("source_key") != source))
    assert rerun.targets.filter(F.col("source_key") == source).isEmpty()
    assert rerun.targets.count() == rerun.outcomes.count()
    refused = spark.read.parquet(f"{out}/refused_mappings/run_id=13")
    assert {r.destination_field for r in refused.collect()} == {"descricao"}


def test_a_broken_feed_fails_its_source_alone(spark, odd_dir):
    records, catalog = jobs._records(spark, odd_dir), jobs._catalog(spark, odd_dir)
    before = migrate.migratable(catalog, jobs._mappings(spark, odd_dir)).join(records, "source_key")
    one, other = sorted({r.source_key for r in before.select("source_key").distinct().collect()})[:2]
    broken = spark.createDataFrame([(one, "feed unreachable")], "source_key string, message string")
    got = migrate.run_migration(
        spark, records, jobs._mappings(spark, odd_dir), jobs._checkpoints(spark, odd_dir),
        jobs._parents(spark, odd_dir), catalog, out_dir=fresh_path(spark, "migration-test"),
        run_id=13, sources=[one, other], failed_sources=broken)
    assert {r.source_key for r in got.targets.collect()} <= {other}
    [row] = got.ledger.filter("record_offset is null").collect()
    assert (row.source_key, row.error_reason) == (one, "feed unreachable")
    status = {r.source_key: r.status for r in got.checkpoints.filter("run_id = 13").collect()}
    assert status[one] == "failed" and set(status) <= {one, other}


def test_delivery_gives_each_current_record_one_outcome(spark, odd_dir):
    outcomes = jobs.deliver_records(spark, odd_dir)
    saved = {(r.source_key, r.record_offset) for r in outcomes.filter("saved").collect()}
    want = {(r.source_key, r.record_offset) for r in jobs.build_target_records(spark, odd_dir).collect()}
    assert saved == want
    assert outcomes.groupBy("source_key", "record_offset").count().filter("count > 1").isEmpty()
    assert outcomes.filter("not saved and cause is null").isEmpty()
