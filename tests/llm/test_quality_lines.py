import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordflow.llm.lines import drop_boilerplate
from recordflow.llm.quality import judge_quality, text_measures


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    found = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if found[w] > 1 for i in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_counts_in_python(spark, docs, odd_docs):
    texts = [None, "", " \n\t", "a", "a b c d e " * 3, "x y z w v x y z w v", "é # $\né # $\n\n",
             "a b c d e f\x0ba b c d e g", "q " * 4000]
    for table in (docs(texts), odd_docs.select("doc_id", "text")):
        rows = text_measures(table).select("text", "n_words", "word_chars", "n_symbols",
                                           "n_dup_lines", "n_repeat_words").collect()
        assert len(rows) == table.count()
        assert all(tuple(r[1:]) == measures(r.text or "") for r in rows)


def test_verdicts_agree_with_labels(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    rows = judge_quality(docs).join(labels, "doc_id").where("not base_failed and quality is not null")
    right = rows.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_of_an_empty_table(spark, docs):
    assert judge_quality(docs([])).count() == 0


def test_lines_are_dropped_by_their_share_of_the_hosts_pages(spark, docs):
    menu = ["Home  | About", " Home  | About "]
    pages = [f"{menu[k % 2]}\nown text {k}\n\nshared once" if k < 6 else f"own text {k}"
             for k in range(20)]
    table = docs(pages, source="a").union(docs(["Home  | About", None], [90, 91], source="b")).union(
        docs(["Home  | About"], [92], source=None))
    got = {r.doc_id: (r.text, r.lines_dropped)
           for r in drop_boilerplate(table, most_ratio=0.25, least_pages=3).collect()}
    assert len(got) == 23
    for k, page in enumerate(pages):
        lines = page.split("\n")
        kept = [x for x in lines if x.strip() not in ("Home  | About", "shared once")]
        assert got[k] == ("\n".join(kept), len(lines) - len(kept))
    assert got[90] == ("Home  | About", 0) and got[91] == (None, 0) and got[92] == ("Home  | About", 0)


def all_runs(line):
    """A line's hashes of three words, by the hash function that Spark has."""
    words = re.split(r"\s+", line.lower(), flags=re.A)
    hashes = set()
    for k in range(max(len(words) - 3, 0) + 1):
        value = 42
        for word in words[k:k + 3]:
            value = xxh64_intdigest(word.encode(), value)
        hashes.add(value - (value >> 63 << 64))
    return sorted(hashes)


def test_line_shares_equal_counts_in_python(spark, odd_docs):
    rows = odd_docs.select("source", "text").collect()
    trim = lambda line: line.strip(" \t\n\x0b\f\r")
    raw = {(r.source, r.text): [x for x in (r.text or "").split("\n") if trim(x)] for r in rows}
    lines_of = {page: set(map(trim, lines)) for page, lines in raw.items()}
    plain = Counter((source, x) for (source, _), lines in lines_of.items() for x in lines)
    runs = {}
    for page, lines in raw.items():
        often = [plain[page[0], trim(x)] >= 3 for x in lines]
        if any(often):
            own = [x for x, repeated in zip(lines, often) if not repeated] or lines
            runs[page] = sorted({run for x in own for run in all_runs(x)[:64]})[:64]
    copies = Counter((source, run) for (source, _), found in runs.items() for run in found)
    for (source, line), times in plain.items():
        if times >= 3:
            copies.update({(source, run): times for run in all_runs(line)})
    pages, found = defaultdict(float), defaultdict(float)
    for page, lines in lines_of.items():
        source, shared = page[0], runs.get(page)
        weight = 1 / sorted(copies[source, x] for x in shared)[len(shared) // 8] if shared else 1
        pages[source] += weight
        for line in lines:
            found[source, line] += weight
    want = sum(round(found[r.source, trim(x)], 6) >= 3
               and found[r.source, trim(x)] > 0.05 * pages[r.source]
               for r in rows if r.source is not None for x in (r.text or "").split("\n"))
    got = drop_boilerplate(odd_docs, most_ratio=0.05, least_pages=3)
    assert got.columns == [*odd_docs.columns, "lines_dropped"]
    assert got.groupBy().sum("lines_dropped").first()[0] == want


@pytest.mark.parametrize("own_words", [8, 15, 60])
def test_long_menus_go_from_pages_with_short_texts(docs, own_words):
    rng = random.Random(own_words)
    menu = "\n".join(f"menu entry {k} of this site" for k in range(25))
    own = [" ".join(f"w{rng.randrange(5000)}" for _ in range(own_words)) for _ in range(100)]
    found = drop_boilerplate(docs([f"{menu}\n{t}" for t in own]))
    got = {r.doc_id: r.text for r in drop_boilerplate(found).collect()}  # has lines_dropped by now
    assert [got[k] for k in range(100)] == own


def test_copied_articles_are_no_boilerplate(spark, docs):
    rng = random.Random(5)
    some = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    copied, edited = ([some(40) for _ in range(6)] for _ in range(2))
    near = []
    for k in range(60):
        lines = [line.split() for line in edited]
        for at in (k % 6, (k // 6) % 6):
            lines[at][k % 40] = f"edit{k}"
        near.append("\n".join(map(" ".join, lines)))
    own = [some(60) for _ in range(60)]
    texts = ["Menu\n" + t for t in ["\n".join(copied)] * 60 + near + own]
    got = {r.doc_id: r.text for r in drop_boilerplate(docs(texts)).collect()}
    assert [got[k] for k in range(180)] == [t.removeprefix("Menu\n") for t in texts]
