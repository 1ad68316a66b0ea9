"""Every record sent ends with one outcome. The target's answers are made up."""

import datetime as dt

from recordflow import jobs

T = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
OK = '{"status": 0, "data": [{"id": %s}]}'


def test_no_record_sent_is_lost(spark, odd_dir):
    closed = jobs.close_delivery(spark, odd_dir)
    assert closed.columns == ["source_key", "record_offset", "saved", "target_id", "reason", "target_ids"]
    want = jobs.build_target_records(spark, odd_dir).select("source_key", "record_offset")
    assert closed.select(*want.columns).exceptAll(want).isEmpty()
    assert closed.count() == want.count()
