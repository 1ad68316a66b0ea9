"""Personal data is made up for these tests."""

import random
import re

import pytest

from recordflow.llm import pii
from recordflow.llm.pii import disguised_spans, personal_data, plain_spans


def by_pattern(text):
    """The four patterns read literally."""
    found = [(m.start(), 0, m.end(), "email") for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end(), "ip") for m in re.finditer(
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in re.sub("[^0-9]", "", m[0])][::-1]
        total = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end(), "card"))
    found += [(m.start(), 3, m.end(), "phone") for m in re.finditer(
        r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_plain_finds_equal_the_patterns():
    rng = random.Random(3)
    for _ in range(20000):
        letters = rng.choice(["a@.b-@.", "0123456789 -", "1234.0.255.00", "+1 ()-.23456", "a@b.1+2 é٣"])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 40)))
        assert [tuple(s) for s in plain_spans(text)] == by_pattern(text)


@pytest.mark.parametrize("text, kind, shown", [
    ("mail john.doe (at) example (dot) com now", "email", "john.doe (at) example (dot) com"),
    ("é jane at example dot org ok", "email", "jane at example dot org"),
    ("to jоhn@exаmple.com today", "email", "jоhn@exаmple.com"),
    ("plus one two three four five five five zero one two three, ok", "phone",
     "plus one two three four five five five zero one two three"),
    ("mail jane@example dot com now", "email", "jane@example dot com"),
    ("host 192 dot 168 dot 0 dot 1 is up", "ip", "192 dot 168 dot 0 dot 1"),
    ("call +1 five five five 867 5309 now", "phone", "+1 five five five 867 5309"),
])
def test_disguises_map_back_to_the_source(text, kind, shown):
    [span] = disguised_spans(text, plain_spans(text))
    assert (span.kind, text[span.start:span.end]) == (kind, shown)


def test_windows_show_what_the_whole_text_shows(monkeypatch):
    rng = random.Random(4)
    parts = ["jane", "@", "exаmple", " dot ", " (at) ", " at ", "com", "five", "plus ", "+1", " ", "  ",
             "\n", "867", "-", ".", "192", "one", "[dot]", "５", "\xa0", "(", ")", "the", "é", "…", ", "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(20000)]
    texts += [" ".join(rng.choices(["five", "+1", "555", "0", "one", "(2)", "x"], k=14)) for _ in range(5000)]
    got = [disguised_spans(t, plain_spans(t)) for t in texts]
    monkeypatch.setattr(pii, "windows", lambda text, changes: [[0, len(text)]])
    monkeypatch.setattr(pii, "rewrites", lambda text: list(pii._REWRITE.finditer(text)))
    assert got == [disguised_spans(t, plain_spans(t)) for t in texts] and sum(map(len, got)) > 100


@pytest.mark.parametrize("text", ["we met at the dot com", "at last", "one two three", "a.b@c.de (at) x"])
def test_ordinary_words_are_no_disguise(text):
    assert disguised_spans(text, plain_spans(text)) == []


def test_odd_and_very_long_texts(spark, docs):
    texts = [None, "", "a" * 300_000, "1" * 300_000, "(at) " * 20_000 + "x@y.zz", "é" * 100_000]
    rows = {r.doc_id: r for r in personal_data(docs(texts)).collect()}
    assert [len(rows[k].plain) for k in range(6)] == [0, 0, 0, 0, 1, 0]
    assert personal_data(docs([])).count() == 0
