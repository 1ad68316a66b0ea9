import re

import numpy as np
import pytest

from recordflow.llm.components import connected_components
from recordflow.llm.simhash import (close_links, close_pairs, deal_subtries, fingerprint, join_roots,
                                    near_duplicates)


@pytest.mark.parametrize("n", [0, 1, 400])
def test_close_pairs_equal_all_pairs_compared(n):
    rng = np.random.default_rng(n)
    x = rng.integers(0, 2**63, n // 3 + 1, dtype="u8")[rng.integers(0, n // 3 + 1, n)]
    for _ in range(3):
        x = x ^ (np.uint64(1) << rng.integers(0, 64, n, dtype="u8"))
    x = np.unique(x)
    got = [p for i, j in close_pairs(x, x, 3, True) for p in zip(i.tolist(), j.tolist())]
    near = np.bitwise_count(x[:, None] ^ x[None, :]) <= 3 if len(x) else np.zeros((0, 0))
    assert sorted(got) == sorted(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near, 1)))))


def test_fingerprint_counts_each_bit_of_the_shingle_hashes():
    from xxhash import xxh64_intdigest

    for text in ["", " \t", "One", "one TWO", "A b c É d a b c", "x\x0by z\xa0w v"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64)
                   if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) == want


def test_groups_equal_brute_force(spark, odd_docs):
    rows = near_duplicates(odd_docs).toPandas()
    assert len(rows) == odd_docs.count()
    prints = np.array([int(f, 16) for f in rows["fingerprint"]], "u8")
    root = np.arange(len(rows))
    join_roots(root, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3))
    want = rows.groupby(root)["doc_id"].transform("min")
    assert (rows["component_id"] == want).all()


def many_prints(spark, n):
    """Random fingerprints, every other one a few bits from the one before it."""
    rng = np.random.default_rng(n)
    x = rng.integers(0, 2**64, n, dtype="u8")
    x[1::2] = x[::2]
    for _ in range(4):
        x[1::2] ^= np.uint64(1) << rng.integers(0, 64, n // 2, "u8")
    x = np.unique(x)
    return x, spark.createDataFrame(list(zip(range(len(x)), x.view("i8").tolist())), "id long, bits long")


def test_copies_of_a_fingerprint_do_not_grow_with_their_number(spark):
    x, prints = many_prints(spark, 20_000)
    # As many subtries as a billion fingerprints have with 200,000 to each.
    tasks = deal_subtries(prints, len(x), 3, subtrie_rows=4)
    assert tasks.count() < 8 * len(x)


@pytest.mark.parametrize("most, subtrie_rows", [(0, 50), (2, 7), (3, 200_000), (3, 60)])
def test_links_across_subtries_and_slices(spark, most, subtrie_rows):
    x, prints = many_prints(spark, 2_000)
    root, want = np.arange(len(x)), np.arange(len(x))
    links = close_links(prints, len(x), most, subtrie_rows).toPandas()
    join_roots(root, links["a"].to_numpy("i8"), links["b"].to_numpy("i8"))
    join_roots(want, *np.nonzero(np.bitwise_count(x[:, None] ^ x[None, :]) <= most))
    assert (root == want).all() and (most == 0 or (want != np.arange(len(x))).any())


def test_rows_without_id_and_empty_tables(spark, docs):
    rows = near_duplicates(docs(["a b c d", "a b c d", None, "", "q r s"], [None, 7, 3, 2, None]))
    got = {(r.doc_id, r.component_id) for r in rows.collect()}
    assert got == {(None, 7), (7, 7), (3, 2), (2, 2), (None, None)}
    assert near_duplicates(docs([])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(500, 500)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 160)}}
