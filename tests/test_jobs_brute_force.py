"""Jobs without reference SQL, checked against plain-Python versions on the odd tables.

The odd tables hold nulls, exact repeats and repeated keys, so these checks
cover the awkward cases: ties, repeats, missing parents and checkpoints.
"""

import json
from collections import Counter, defaultdict

from recordflow import jobs, vocabulary
from recordflow.operators import records as rc
from recordflow.schema import TARGET_FIELDS
from recordflow.sources.tables import read_table
from tests import pyref


def rows(spark, tables, name):
    return read_table(spark, tables, name).collect()


def entries(attrs):
    return tuple(sorted(attrs.items(), key=lambda kv: (kv[0], kv[1] is not None, kv[1] or "")))


def test_dedupe_keeps_latest_fetch_and_counts_copies(spark, odd_dir):
    groups = defaultdict(list)
    for r in rows(spark, odd_dir, "lead_records"):
        groups[(r.source_key, r.record_offset)].append(r)
    got = {(r.source_key, r.record_offset): r for r in jobs.dedupe_records(spark, odd_dir).collect()}
    assert got.keys() == groups.keys()
    for key, rs in groups.items():
        g = got[key]
        latest = max(r.fetched_at for r in rs)
        assert g.fetched_at == latest
        assert entries(g.attrs) in {entries(r.attrs) for r in rs if r.fetched_at == latest}
        assert g.copies == len(rs)
        assert g.changed == (len({entries(r.attrs) for r in rs}) > 1)


def mapped_columns(maps):
    out = defaultdict(set)
    for m in maps:
        if m.source_table == "companies" and m.destination_field is not None:
            out[m.source_key].add(m.source_column)
    return out


def test_quarantine_reasons(spark, odd_dir):
    cols = mapped_columns(rows(spark, odd_dir, "field_mappings"))
    want = Counter()
    for r in rows(spark, odd_dir, "lead_records"):
        clean = {k: pyref.sanitize(v) for k, v in r.attrs.items()}
        if all(v is None for v in clean.values()):
            want[(r.source_key, r.record_offset, "empty")] += 1
        elif not any(clean[k] is not None for k in clean if k in cols[r.source_key]):
            want[(r.source_key, r.record_offset, "no_mapped_value")] += 1
    got = Counter((r.source_key, r.record_offset, r.reason)
                  for r in jobs.quarantine_records(spark, odd_dir).collect())
    assert got == want


def test_column_fill_rates(spark, odd_dir):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows(spark, odd_dir, "lead_records"):
        for k, v in r.attrs.items():
            c = pyref.sanitize(v)
            w = want[(r.source_key, k)]
            w[0] += 1
            w[1] += v is None
            w[2] += c is None
            w[3] += v is not None and c != v
    got = {(r.source_key, r.source_column): [r.present, r.raw_null, r.clean_null, r.changed]
           for r in jobs.column_fill_rates(spark, odd_dir).collect()}
    assert got == dict(want)


def test_identifier_drift(spark, odd_dir):
    current = {(r.source_key, r.record_offset): r.attrs
               for r in jobs.dedupe_records(spark, odd_dir).collect()}
    got = {r.id: r for r in jobs.identifier_drift(spark, odd_dir).collect()}
    errors = [e for e in rows(spark, odd_dir, "import_errors") if e.record_offset is not None]
    assert got.keys() == {e.id for e in errors}
    for e in errors:
        attrs = current.get((e.source_key, e.record_offset))
        ident = None
        if attrs is not None:
            ident = next((attrs[k] for k in ("legal_name", "name", "id")
                          if attrs.get(k) is not None), None)
        g = got[e.id]
        assert (g.found, g.current_identifier) == (attrs is not None, ident)
        assert g.drift == (e.record_identifier is not None and e.record_identifier != ident)


def test_mapping_coverage(spark, odd_dir):
    seen = {(r.source_key, k) for r in rows(spark, odd_dir, "lead_records") for k in r.attrs}
    reg = {(m.source_key, m.source_column): m.destination_field is not None
           for m in rows(spark, odd_dir, "field_mappings") if m.source_table == "companies"}
    want = {}
    for s in {s for s, _ in seen}:
        cols = {c for t, c in seen if t == s}
        regc = {c for t, c in reg if t == s}
        want[s] = (sum(1 for c in cols if reg.get((s, c)) is True),
                   sum(1 for c in cols if reg.get((s, c)) is False),
                   len(cols - regc), len(regc - cols))
    got = {r.source_key: (r.mapped, r.unmapped, r.missing, r.stale)
           for r in jobs.mapping_coverage(spark, odd_dir).collect()}
    assert got == want


def listed_keys(spark, tables):
    return {r.source_key for r in jobs.refresh_catalog(spark, tables).collect()}


def test_migratable_sources(spark, odd_dir):
    listed = listed_keys(spark, odd_dir)
    mapped = {m.source_key for m in rows(spark, odd_dir, "field_mappings")}
    held = {r.source_key for r in rows(spark, odd_dir, "lead_records")}
    got = {r.source_key: (r.in_catalog, r.has_mappings, r.has_records, r.state)
           for r in jobs.migratable_sources(spark, odd_dir).collect()}
    want = {}
    for s in listed | mapped | held:
        state = "ready" if s in listed and s in mapped else "unmapped" if s in listed else "unlisted"
        want[s] = (s in listed, s in mapped, s in held, state)
    assert got == want


def latest_offsets(spark, tables):
    best = {}
    for c in rows(spark, tables, "run_checkpoints"):
        if c.source_key not in best or (c.updated_at, c.id) > (best[c.source_key].updated_at,
                                                                best[c.source_key].id):
            best[c.source_key] = c
    return best


def test_resume_records(spark, odd_dir):
    listed = listed_keys(spark, odd_dir)
    best = latest_offsets(spark, odd_dir)
    want = {(r.source_key, r.record_offset) for r in jobs.dedupe_records(spark, odd_dir).collect()
            if r.source_key in listed
            and r.record_offset >= (best[r.source_key].last_offset if r.source_key in best else 0)}
    got = [(r.source_key, r.record_offset) for r in jobs.resume_records(spark, odd_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_seed_checkpoints(spark, odd_dir):
    listed = listed_keys(spark, odd_dir)
    best = latest_offsets(spark, odd_dir)
    own = {c.source_key: c for c in rows(spark, odd_dir, "run_checkpoints") if c.run_id == 13}
    want = {}
    for s in listed:
        if s in own:
            want[s] = (13, own[s].parent_id, own[s].last_offset, own[s].status)
        elif s in best:
            want[s] = (13, best[s].parent_id, best[s].last_offset, "pending")
        else:
            want[s] = (13, None, 0, "pending")
    got = {r.source_key: (r.run_id, r.parent_id, r.last_offset, r.status)
           for r in jobs.seed_checkpoints(spark, odd_dir).collect()}
    assert got == want


def test_attach_parents(spark, odd_dir):
    held = {r.source_key for r in rows(spark, odd_dir, "lead_records")}
    first = {}
    for p in rows(spark, odd_dir, "search_parents"):
        if p.source_key not in first or p.parent_id < first[p.source_key].parent_id:
            first[p.source_key] = p
    got = {r.source_key: r for r in jobs.attach_parents(spark, odd_dir).collect()}
    assert got.keys() == held
    ids = [r.parent_id for r in got.values()]
    assert len(ids) == len(set(ids))
    existing_ids = {p.parent_id for p in rows(spark, odd_dir, "search_parents")}
    for s, r in got.items():
        if s in first:
            assert (r.parent_id, r.created, r.status, r.results_count) == (
                first[s].parent_id, False, first[s].status, first[s].results_count)
        else:
            assert r.created and r.status == 1 and r.results_count == 0
            assert r.parent_id not in existing_ids


def classify(status, body):
    if not 200 <= status <= 299:
        return False, None, "http"
    try:
        v = json.loads(body, object_pairs_hook=lambda kv: dict(kv) if len({k for k, _ in kv}) == len(kv)
                       else (_ for _ in ()).throw(ValueError("repeated key")))
    except (TypeError, ValueError):
        return False, None, "rejected"
    st = v.get("status") if isinstance(v, dict) else None
    if isinstance(st, bool) or not isinstance(st, (int, float)) or st != 0:
        return False, None, "rejected"
    data = v.get("data")
    first = data[0] if isinstance(data, list) and data else None
    rid = first.get("id") if isinstance(first, dict) else None
    if isinstance(rid, bool) or not isinstance(rid, (int, float)) or rid != int(rid):
        return False, None, "no_id"
    return True, int(rid), None


def test_classify_acks(spark, odd_dir):
    want = Counter((r.source_key, r.record_offset, *classify(r.http_status, r.body))
                   for r in rows(spark, odd_dir, "sink_responses"))
    got = Counter((r.source_key, r.record_offset, r.saved, r.target_id, r.reason)
                  for r in jobs.classify_acks(spark, odd_dir).collect())
    assert got == want


def test_deduce_mappings_follow_the_vocabulary(spark, odd_dir):
    first_rule = {}
    for col, order, dest, key, conf in vocabulary.rule_rows():
        if col not in first_rule or order < first_rule[col][0]:
            first_rule[col] = (order, dest, key, conf)
    seen = {(r.source_key, k) for r in rows(spark, odd_dir, "lead_records") for k in r.attrs}
    got = {(r.source_key, r.source_column): (r.destination_field, r.additional_info_key, r.confidence)
           for r in jobs.deduce_mappings(spark, odd_dir).collect()}
    want = {(s, c): first_rule[c][1:] if c in first_rule else ("additionalInfo", None, "low")
            for s, c in seen}
    assert got == want
    assert all(f in TARGET_FIELDS for f, _, _ in got.values() if f is not None)


def test_bootstrap_adds_only_absent_triples(spark, odd_dir):
    existing = rows(spark, odd_dir, "field_mappings")
    triples = {(m.source_key, m.source_table, m.source_column) for m in existing}
    out = jobs.bootstrap_mappings(spark, odd_dir).collect()
    keys = [(r.source_key, r.source_table, r.source_column) for r in out]
    assert len(keys) == len(set(keys)) and triples <= set(keys)
    added = [r for r in out if (r.source_key, r.source_table, r.source_column) not in triples]
    assert all(r.origin == "deduced" and r.destination_domain == "LeadResult" for r in added)
    summary = jobs.bootstrap_summary(spark, odd_dir).first()
    assert summary.applied == len(added)
    assert summary.sources_processed == len(listed_keys(spark, odd_dir))


def test_classify_parent_acks(spark, odd_dir):
    want = Counter()
    for r in rows(spark, odd_dir, "sink_responses"):
        saved, target, _ = classify(r.http_status, r.body)
        if not saved:
            continue
        first = json.loads(r.body)["data"][0]
        if "statusSelect" not in first:
            continue
        vals = [first.get(k) for k in ("version", "statusSelect", "resultsNumber")]
        valid = all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals)
        want[(r.source_key, r.record_offset, target, valid,
              *([int(v) for v in vals] if valid else [None, None, None]))] += 1
    got = Counter((r.source_key, r.record_offset, r.target_id, r.valid, r.version, r.status,
                   r.results_count) for r in jobs.classify_parent_acks(spark, odd_dir).collect())
    assert got == want


def test_normalize_seed_first_row_in_file_order(spark, odd_dir):
    import pyarrow.parquet as pq

    first = {}
    for r in pq.read_table(f"{odd_dir}/mapping_seed.parquet").to_pylist():
        key = (r["source_key"], r["source_table"], r["source_column"])
        first.setdefault(key, r)
    want = {}
    for key, r in first.items():
        conf = None if r["confidence"] in (None, "unmapped") else r["confidence"]
        info = r["additional_info_key"] if r["destination_field"] == "additionalInfo" else None
        want[key] = (r["destination_domain"], r["destination_field"], info, conf, r["note"], "seed")
    got = {(r.source_key, r.source_table, r.source_column):
           (r.destination_domain, r.destination_field, r.additional_info_key, r.confidence,
            r.note, r.origin)
           for r in jobs.normalize_seed(spark, odd_dir).collect()}
    assert got == want


def test_merge_new_mappings_keeps_every_existing_row(spark, odd_dir):
    existing = {(m.source_key, m.source_table, m.source_column): m
                for m in rows(spark, odd_dir, "field_mappings")}
    seed = {(r.source_key, r.source_table, r.source_column): r
            for r in jobs.normalize_seed(spark, odd_dir).collect()}
    out = jobs.merge_new_mappings(spark, odd_dir).collect()
    got = {(r.source_key, r.source_table, r.source_column): r for r in out}
    assert len(out) == len(got) == len(existing.keys() | seed.keys())
    for key, r in got.items():
        src = existing.get(key) or seed[key]
        assert (r.destination_field, r.additional_info_key, r.confidence, r.origin) == (
            src.destination_field, src.additional_info_key, src.confidence, src.origin)


def test_seed_summary_counts_added_and_present_triples(spark, odd_dir):
    existing = {(m.source_key, m.source_table, m.source_column)
                for m in rows(spark, odd_dir, "field_mappings")}
    seed = {(r.source_key, r.source_table, r.source_column)
            for r in rows(spark, odd_dir, "mapping_seed")}
    got = jobs.seed_summary(spark, odd_dir).first()
    assert (got.applied, got.skipped) == (len(seed - existing), len(seed & existing))
    merged = jobs.merge_new_mappings(spark, odd_dir).count()
    assert merged == len(existing) + got.applied


def test_current_records_keep_their_digest(spark):
    records = spark.createDataFrame([("S", 1, 1, {"b": "2", "a": None}), ("S", 1, 2, {"b": "3"})],
                                    "source_key string, record_offset long, fetched_at long, "
                                    "attrs map<string,string>")
    got = rc.current_records(records, digest="digest").withColumn("want", rc.attrs_digest("attrs"))
    assert [(r.attrs, r.digest == r.want) for r in got.collect()] == [({"b": "3"}, True)]
