"""Replaying failed records: labels, summary and a second replay over the settled ledger."""

from recordflow import jobs
from recordflow.plans import replay
from recordflow.session import fresh_path


def _replay(spark, tables, errors, run_id, **more):
    return replay.run_replay(spark, errors, jobs._records(spark, tables), jobs._mappings(spark, tables),
                             jobs._parents(spark, tables), fresh_path(spark, "replay-test"), run_id=run_id,
                             now="2026-03-01 00:00:00", **more)


def test_summary_adds_up_and_a_second_replay_sends_only_what_is_left(spark, odd_dir):
    errors = jobs._errors(spark, odd_dir)
    first = _replay(spark, odd_dir, errors, 20)
    s = first.summary.first()
    unresolved = errors.filter("NOT resolved").count()
    assert s.matched == s.attempted == unresolved
    assert s.resolved + s.failed + s.skipped == s.attempted
    assert s.blocks == -(-s.attempted // s.block_size)

    labels = {r.id: r.outcome for r in first.labels.collect()}
    ledger = {r.id: r for r in first.ledger.collect()}
    assert len(ledger) == errors.count()
    for i, outcome in labels.items():
        assert ledger[i].resolved == (outcome == "resolved")

    second = _replay(spark, odd_dir, first.ledger, 21)
    again = {r.id for r in second.labels.collect()}
    assert again == {i for i, o in labels.items() if o != "resolved"}
    assert second.summary.first().matched == len(again)


def _send_even_offsets(pdf):
    """A made-up target that accepts records at even offsets and leaves the rest unanswered."""
    pdf = pdf[pdf["record_offset"] % 2 == 0]
    return pdf[["source_key", "record_offset"]].assign(
        saved=True, target_id=pdf["record_offset"] + 1, message=None, cause=None)


def test_replayed_records_raise_their_parents_totals(spark, odd_dir):
    errors, parents = jobs._errors(spark, odd_dir), jobs._parents(spark, odd_dir).collect()
    for number, more in ((22, {}), (23, {"send": _send_even_offsets})):
        got = _replay(spark, odd_dir, errors, number, **more)
        saves = {}
        for r in got.outcomes.filter("saved").select("source_key", "record_offset").distinct().collect():
            saves[r.source_key] = saves.get(r.source_key, 0) + 1
        raised = {r.source_key: r for r in got.raised.collect()}
        assert saves and {k: r.added for k, r in raised.items()} == saves
        before = {p.parent_id: p.results_count for p in parents}
        for r in raised.values():
            own = [p.parent_id for p in parents if p.source_key == r.source_key]
            assert r.created == (not own) and r.parent_id == min(own, default=r.parent_id)
            assert r.results_count == before.get(r.parent_id, 0) + r.added
        after = {p.parent_id: p.results_count for p in got.parents.collect()}
        assert after == before | {r.parent_id: r.results_count for r in raised.values()}
        if more:
            open_still = got.ledger.join(got.labels.filter("outcome = 'failed'"), "id").filter("resolved")
            assert open_still.isEmpty()
            assert got.outcomes.filter("saved and record_offset % 2 = 1").isEmpty()
