"""Previews of registry edits and overwritten values, against plain Python over every record."""

from collections import Counter, defaultdict

import pytest

from recordflow import jobs
from recordflow.operators import mapping as mp
from recordflow.schema import JSON_FIELDS, TARGET_FIELDS
from recordflow.sources.tables import read_table
from tests import pyref


def by_source(mappings):
    found = defaultdict(list)
    for m in mappings:
        if m.source_table == "companies":
            found[m.source_key].append(m)
    return found


@pytest.mark.parametrize("tables", ["odd_dir", "sf_dir"])
def test_preview_shows_every_value_that_edits_change(spark, request, tables):
    tables = request.getfixturevalue(tables)
    old = by_source(read_table(spark, tables, "field_mappings").collect())
    edited = {r.id: r.destination_field for r in jobs.override_mappings(spark, tables).collect()}
    want = {}
    for r in jobs.dedupe_records(spark, tables).collect():
        attrs = {k: pyref.sanitize(v) for k, v in r.attrs.items()}
        maps = old[r.source_key]
        before = pyref.target(attrs, maps)
        after = pyref.target(attrs, [_Edited(m, edited[m.id]) for m in maps])
        for f in TARGET_FIELDS:
            a, b = (before or {}).get(f), (after or {}).get(f)
            if a != b:
                want[r.source_key, r.record_offset, f] = a, b
    rows = jobs.preview_mapping_edits(spark, tables).collect()
    got = {(r.source_key, r.record_offset, r.field): (r.before, r.after) for r in rows}
    assert len(got) == len(rows) and got == want and want


class _Edited:
    def __init__(self, mapping, destination_field):
        self.source_column, self.additional_info_key = mapping.source_column, mapping.additional_info_key
        self.destination_field = destination_field


def test_equal_registries_change_nothing(spark, odd_dir):
    mappings = read_table(spark, odd_dir, "field_mappings")
    records = read_table(spark, odd_dir, "lead_records")
    assert mp.preview_mappings(records, mappings, mappings).count() == 0


@pytest.mark.parametrize("tables", ["odd_dir", "sf_dir"])
def test_overwritten_values(spark, request, tables):
    tables = request.getfixturevalue(tables)
    fields = defaultdict(lambda: defaultdict(list))
    for source, maps in by_source(read_table(spark, tables, "field_mappings").collect()).items():
        for m in maps:
            if m.destination_field in TARGET_FIELDS and m.destination_field not in JSON_FIELDS:
                fields[source][m.destination_field].append(m.source_column)
    want = defaultdict(Counter)
    for r in read_table(spark, tables, "lead_records").collect():
        for field, columns in fields[r.source_key].items():
            values = [(c, pyref.sanitize(r.attrs.get(c))) for c in sorted(columns, key=str.encode)]
            values = [(c, v) for c, v in values if v is not None]
            for c, v in values if len(columns) > 1 else []:
                want[r.source_key, c, field].update(
                    filled=1, won=c == values[-1][0], lost=v != values[-1][1])
    got = {(r.source_key, r.source_column, r.destination_field): Counter(
        filled=r.filled, won=r.won, lost=r.lost)
        for r in jobs.overwritten_values(spark, tables).collect()}
    assert got == want


def test_refused_mappings_are_stored_beside_the_targets(spark, odd_dir, tmp_path):
    mappings = read_table(spark, odd_dir, "field_mappings")
    mp.build_target_records(read_table(spark, odd_dir, "lead_records"), mappings,
                            refused_path=str(tmp_path / "refused"))
    stored = {r.id for r in spark.read.parquet(str(tmp_path / "refused")).collect()}
    assert stored == {r.id for r in mp.validate_mappings(mappings).collect()} != set()
