"""Mapping records onto the target: precedence, JSON packing, brute force."""

import json

from recordflow import jobs
from recordflow.operators import mapping as mp
from recordflow.operators import records as rc
from recordflow.schema import JSON_FIELDS, PLAIN_FIELDS
from tests import pyref

MAPPING_SCHEMA = ("id long, source_key string, source_table string, source_column string, "
                  "destination_domain string, destination_field string, "
                  "additional_info_key string, transform string, confidence string, "
                  "note string, origin string, created_at timestamp, updated_at timestamp")


def registry(spark, rows):
    full = [(i + 1, s, "companies", c, "LeadResult", d, k, None, None, None, "seed", None, None)
            for i, (s, c, d, k) in enumerate(rows)]
    return spark.createDataFrame(full, MAPPING_SCHEMA)


def records(spark, rows):
    return spark.createDataFrame(
        [(s, o, None, a) for s, o, a in rows],
        "source_key string, record_offset long, fetched_at timestamp, attrs map<string,string>")


def test_later_column_name_wins_unless_null(spark):
    m = registry(spark, [("S", "phone", "phoneUnformatted", None),
                         ("S", "phone2", "phoneUnformatted", None)])
    r = records(spark, [("S", 0, {"phone": "1", "phone2": "2"}),
                        ("S", 1, {"phone": "1", "phone2": None})])
    got = {x.record_offset: x.phoneUnformatted for x in mp.apply_mappings(r, m).collect()}
    assert got == {0: "2", 1: "1"}


def test_null_destination_and_null_value_are_left_out(spark):
    m = registry(spark, [("S", "a", None, None), ("S", "b", "title", None)])
    r = records(spark, [("S", 0, {"a": "x", "b": None})])
    row = mp.apply_mappings(r, m).first()
    assert row.title is None and row.additionalInfo is None


def test_pack_keeps_first_position_and_last_value(spark):
    m = registry(spark, [("S", "cnpj", "additionalInfo", "sourceTaxId"),
                         ("S", "company_size", "additionalInfo", None),
                         ("S", "tax_id", "additionalInfo", "sourceTaxId")])
    r = records(spark, [("S", 0, {"cnpj": "123", "company_size": "large"}),
                        ("S", 1, {"cnpj": "123", "company_size": "large", "tax_id": "9"}),
                        ("S", 2, {"cnpj": None, "company_size": None})])
    got = {x.record_offset: x.additionalInfo for x in mp.pack_json_fields(r, m).collect()}
    assert got[0] == '{"sourceTaxId":"123","company_size":"large"}'
    assert got[1] == '{"sourceTaxId":"9","company_size":"large"}'
    assert got[2] is None


def test_json_values_are_looked_up_once_for_each_entry(spark):
    m = registry(spark, [("S", "a", "additionalInfo", None)])
    plan = mp.pack_json_fields(records(spark, [("S", 0, {"a": "1"})]), m) \
        ._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("element_at(attrs") == len(JSON_FIELDS)


def test_odd_records_and_mappings_are_packed_like_any_other(spark):
    # A column mapped twice, one without a name, and a name that two columns share.
    m = registry(spark, [("S", "a", "additionalInfo", "n"), ("S", "a", "additionalInfo", "n"),
                         ("S", None, "additionalInfo", "x"), ("S", "b", "additionalInfo", "n"),
                         ("S", "a", "openingHours", None), (None, "a", "additionalInfo", None)])
    r = records(spark, [("S", 0, {"a": "1", "b": None}), ("S", 0, {"b": "2", "a": "1"}),
                        ("S", 1, {}), ("S", 2, None), ("T", 3, {"a": "1"}), (None, 4, {"a": "1"})])
    got = sorted((tuple(x) for x in mp.pack_json_fields(r, m).collect()), key=repr)
    assert got == sorted([("S", 0, '{"n":"1"}', '{"a":"1"}'), ("S", 0, '{"n":"2"}', '{"a":"1"}'),
                          ("S", 1, None, None), ("S", 2, None, None), ("T", 3, None, None),
                          (None, 4, None, None)], key=repr)


def test_destination_outside_target_fails_when_asked(spark):
    m = registry(spark, [("S", "x", "descricao", None)])
    r = records(spark, [("S", 0, {"x": "1"})])
    try:
        mp.build_target_records(r, m, on_invalid="fail").collect()
    except mp.InvalidMappingError:
        return
    raise AssertionError("expected the refused destination to fail the job")


def _brute_force_targets(recs, maps):
    """Plain-Python mapping of deduplicated, sanitized records."""
    by_src = {}
    for m in maps:
        if m.source_table == "companies":
            by_src.setdefault(m.source_key, []).append(m)
    out = {}
    for r in recs:
        rules = sorted(by_src.get(r.source_key, []), key=lambda m: m.source_column.encode())
        row = {}
        for f in PLAIN_FIELDS:
            val = None
            for m in rules:
                if m.destination_field == f and r.attrs.get(m.source_column) is not None:
                    val = r.attrs[m.source_column]
            row[f] = val
        for f in JSON_FIELDS:
            obj = {}
            for m in rules:
                if m.destination_field == f and r.attrs.get(m.source_column) is not None:
                    obj[m.additional_info_key or m.source_column] = r.attrs[m.source_column]
            row[f] = json.dumps(obj, ensure_ascii=False, separators=(",", ":")) if obj else None
        out[(r.source_key, r.record_offset)] = row
    return out


def test_apply_mappings_matches_brute_force(spark, odd_dir):
    maps = [m for m in jobs._mappings(spark, odd_dir).collect()]
    valid = set(PLAIN_FIELDS) | set(JSON_FIELDS)
    maps = [m for m in maps if m.destination_field is None or m.destination_field in valid]
    clean = rc.sanitize_records(rc.current_records(jobs._records(spark, odd_dir))).collect()
    want = _brute_force_targets(clean, maps)
    got = {(x.source_key, x.record_offset): {f: x[f] for f in (*PLAIN_FIELDS, *JSON_FIELDS)}
           for x in jobs.apply_mappings(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])


def test_contactable_matches_brute_force(spark, odd_dir):
    maps = jobs._mappings(spark, odd_dir).collect()
    phone = {}
    email = {}
    for m in maps:
        if m.destination_field == "phoneUnformatted":
            phone.setdefault(m.source_key, set()).add(m.source_column)
        if m.destination_field == "email":
            email.setdefault(m.source_key, set()).add(m.source_column)
    want = 0
    for r in jobs._records(spark, odd_dir).collect():
        clean = {k: pyref.sanitize(v) for k, v in r.attrs.items()}
        if any(clean.get(c) is not None for c in phone.get(r.source_key, ())) and \
                any(clean.get(c) is not None for c in email.get(r.source_key, ())):
            want += 1
    assert jobs.filter_contactable(spark, odd_dir).count() == want


def test_mapping_does_not_shuffle_records(spark, sf_dir):
    clean = rc.sanitize_records(jobs._records(spark, sf_dir))
    good, _ = mp.usable_mappings(jobs._mappings(spark, sf_dir))
    plan = mp.map_fields(clean, good)._jdf.queryExecution().executedPlan().toString()
    # The only exchanges build the small rule table; records join it by broadcast.
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan



def test_pack_equals_the_overflow_fields_of_apply(spark, odd_dir):
    packed = jobs.pack_json_fields(spark, odd_dir).collect()
    applied = jobs.apply_mappings(spark, odd_dir).select(
        "source_key", "record_offset", *JSON_FIELDS).collect()
    assert sorted(map(tuple, packed)) == sorted(map(tuple, applied))


def test_targets_are_the_contactable_rows_of_apply(spark, odd_dir):
    clean = rc.sanitize_records(rc.current_records(jobs._records(spark, odd_dir)))
    keys = {(r.source_key, r.record_offset)
            for r in rc.filter_contactable(clean, jobs._mappings(spark, odd_dir)).collect()}
    applied = [tuple(r) for r in jobs.apply_mappings(spark, odd_dir).collect()
               if (r.source_key, r.record_offset) in keys]
    targets = [tuple(r) for r in jobs.build_target_records(spark, odd_dir).collect()]
    assert sorted(targets) == sorted(applied)


def test_contactable_takes_the_required_fields_and_sources(spark):
    m = registry(spark, [("S", "p", "phoneUnformatted", None), ("S", "e", "email", None),
                         ("S", "w", "website", None), ("T", "p", "phoneUnformatted", None)])
    r = records(spark, [("S", 0, {"p": "1", "e": None, "w": "x"}), ("S", 1, {"p": "1", "e": "a"}),
                        ("T", 0, {"p": "2"})])
    both = rc.filter_contactable(r, m).collect()
    assert [(x.source_key, x.record_offset) for x in both] == [("S", 1)]
    phone = rc.filter_contactable(r, m, required=["phoneUnformatted"], sources=["T"]).collect()
    assert [(x.source_key, x.record_offset) for x in phone] == [("T", 0)]
