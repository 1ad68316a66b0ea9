"""Feed bodies: splitting, parsing, text forms and per-source feed status."""

import json
from recordflow.sources import feed

PAGE_SCHEMA = ("source_key string, page_offset long, page_limit int, fetched_at timestamp, "
               "http_status int, body string, error string")


def pages(spark, rows):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(s, o, lim, t + dt.timedelta(seconds=i), st, b, None)
         for i, (s, o, lim, st, b) in enumerate(rows)], PAGE_SCHEMA)


def test_ingest_rejects_and_text_forms(spark):
    # Made-up bodies: a repeated key, a cut-off object, typed values.
    body = ('{"n":0.0,"m":1.50,"big":1.5E+06,"t":true,"s":"007","o":{"x":[1,2]},"z":null} '
            '{"a":1,"a":2}{"cut":')
    df = feed.ingest_feed_pages(pages(spark, [("S", 10, 50, 200, body)]))
    rows = {r.record_offset: r for r in df.collect()}
    assert sorted(rows) == [10, 11, 12]
    assert rows[10].valid and rows[10].attrs == {
        "n": "0", "m": "1.5", "big": "1500000", "t": "true", "s": "007",
        "o": '{"x":[1,2]}', "z": None}
    assert not rows[11].valid and rows[11].attrs is None
    assert not rows[12].valid


def test_stringify_types(spark):
    body = '{"n":2511174034.76,"b":false,"a":[1],"s":"x","z":null}'
    got = {(r.source_column, r.json_type, r.value)
           for r in feed.stringify_values(pages(spark, [("S", 0, 50, 200, body)])).collect()}
    assert got == {("n", "number", "2511174034.76"), ("b", "boolean", "false"),
                   ("a", "array", "[1]"), ("s", "string", "x")}


def test_feed_status_stops_at_short_or_failed_page(spark):
    full = "\n".join(json.dumps({"i": i}) for i in range(2))
    df = pages(spark, [
        ("A", 0, 2, 200, full), ("A", 2, 2, 200, '{"i":9}'), ("A", 4, 2, 200, full),
        ("B", 0, 2, 200, full), ("B", 2, 2, 500, "<html>"),
        ("C", 0, 2, 200, full)])
    got = {r.source_key: (r.pages_read, r.records, r.end_state, r.next_offset)
           for r in feed.feed_page_status(df).collect()}
    assert got == {"A": (2, 3, "short_page", 3), "B": (2, 2, "failed", 2), "C": (1, 2, "open", 2)}


def _no_repeats(pairs):
    if len({k for k, _ in pairs}) != len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _js_number(x):
    """Number text as JavaScript prints it (shortest round trip)."""
    import numpy as np

    if isinstance(x, int):
        return str(x)
    if x == int(x) and abs(x) < 1e21:
        return str(int(x))
    if 1e-7 <= abs(x) < 1e21:
        return np.format_float_positional(x, trim="-")
    return np.format_float_scientific(x, trim="-", exp_digits=1)


def _typed_text(v):
    if isinstance(v, str):
        return "string", v
    if isinstance(v, bool):
        return "boolean", "true" if v else "false"
    if isinstance(v, (int, float)):
        return "number", _js_number(v)
    kind = "array" if isinstance(v, list) else "object"
    return kind, json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def test_bodies_reach_python_in_small_batches(spark, capsys):
    """An Arrow batch would put thousands of bodies into a worker's memory at once."""
    df = pages(spark, [("S", 0, 50, 200, '{"a": 1}')])
    for plan in (feed.ingest_feed_pages(df), feed.stringify_values(df), feed.page_object_counts(df)):
        capsys.readouterr()
        plan.explain()
        shown = capsys.readouterr().out
        assert "BatchEvalPython" in shown and "ArrowEvalPython" not in shown
