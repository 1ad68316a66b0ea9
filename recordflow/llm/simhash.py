"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint sums up a text's word shingles in 64 bits; similar texts differ
in few of them. All close pairs come from a self-join of the binary trie of
fingerprints: two nodes are traversed together, the bits in which their paths
differ are added up, and the pair is dropped once they exceed the limit.

The work is dealt out by subtries. Cut into one band more than bits may differ,
two close fingerprints agree on all of some band. So there is one trie for each
band, with that band's bits on top, and only nodes within the same subtrie need
to be traversed together: a fingerprint goes to as many tasks as there are
bands, however many fingerprints there are. A task returns what its pairs
connect, never the pairs themselves, so thousands of near copies cost it a few
rows each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recordflow.llm.components import connected_components
from recordflow.session import fresh_path
from recordflow.sources.tables import store

#: Fingerprints of one subtrie in one task; a fuller subtrie is dealt out in slices.
SUBTRIE_ROWS = 200_000
#: Levels of each trie that are always used to deal out the work.
LEAST_DEPTH = 4
#: Node pairs a task holds at a time.
PAIRS_AT_ONCE = 500_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is 1 if over half the shingle hashes have it."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # on bytes, both know ASCII alone
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), "<u8")
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view("u1"), bitorder="little").reshape(-1, 64).sum(0, "int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of ``text`` as a signed long."""
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                         StructField("bits", LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words)
                                 for t in batch.column(1)), "u8", batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("i8"))],
                                             names=schema.names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(read, schema)


def close_pairs(a: np.ndarray, b: np.ndarray, most: int,
                same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in two sorted ``uint64`` arrays whose values differ in at most ``most`` bits.

    A trie node is a range of a sorted array, and its children are the range's
    two parts. With ``same`` the arrays are one, and each pair comes once.
    """
    ones: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def counted(depth: int) -> tuple[np.ndarray, np.ndarray]:
        if depth not in ones:
            ones[depth] = tuple(
                np.concatenate([[0], np.cumsum((x >> np.uint64(63 - depth)) & np.uint64(1),
                                               dtype="int32")], dtype="int32") for x in (a, b))
        return ones[depth]

    todo = [(0, np.array([[0], [len(a)], [0], [len(b)], [0]]))]
    while todo:
        depth, (a0, a1, b0, b1, errors) = todo.pop()
        few = (a1 - a0) * (b1 - b0) <= 16 if depth < 64 else np.ones(len(a0), bool)
        if few.any():
            wide, n = b1[few] - b0[few], (a1[few] - a0[few]) * (b1[few] - b0[few])
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i = np.repeat(a0[few], n) + k // np.repeat(wide, n)
            j = np.repeat(b0[few], n) + k % np.repeat(wide, n)
            near = np.bitwise_count(a[i] ^ b[j]) <= most
            if same:
                near &= i < j
            yield i[near], j[near]
        if few.all():
            continue
        a0, a1, b0, b1, errors = (x[~few] for x in (a0, a1, b0, b1, errors))
        in_a, in_b = counted(depth)
        am, bm = a1 - (in_a[a1] - in_a[a0]), b1 - (in_b[b1] - in_b[b0])
        mirrored = (a0 == b0) & (a1 == b1) if same else np.zeros(len(a0), bool)
        children = np.concatenate([
            [a0, am, b0, bm, errors], [am, a1, bm, b1, errors], [a0, am, bm, b1, errors + 1],
            np.where(mirrored, 0, [am, a1, b0, bm, errors + 1])], axis=1)
        children = children[:, (children[0] < children[1]) & (children[2] < children[3])
                            & (children[4] <= most)]
        for at in range(0, children.shape[1], PAIRS_AT_ONCE):
            todo.append((depth + 1, children[:, at:at + PAIRS_AT_ONCE]))


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Connect positions ``i`` and ``j`` in ``root``, which names each position's first."""
    while True:
        p, q = root[i], root[j]
        apart = p != q
        if not apart.any():
            return
        i, j, p, q = i[apart], j[apart], p[apart], q[apart]
        np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def deal_subtries(prints: DataFrame, count: int, most: int,
                  subtrie_rows: int = SUBTRIE_ROWS) -> DataFrame:
    """Every fingerprint in each task that may hold one within ``most`` bits of it.

    A task is a subtrie of one band's trie (``band``, ``node``), or two slices of it
    (``low``, ``high``) if it has more than ``subtrie_rows`` fingerprints. ``side``
    tells the slices apart. ``bits`` begin with the band.
    """
    bands = min(most + 1, 64)
    width = 64 // bands
    depth = min(width, max(LEAST_DEPTH, math.ceil(math.log2(max(1, 2 * count / subtrie_rows)))))
    turned = F.array(*(F.col("bits") if not k else
                       F.shiftleft("bits", k * width).bitwiseOR(
                           F.shiftrightunsigned("bits", 64 - k * width)) for k in range(bands)))
    nodes = (prints.select("id", F.posexplode(turned).alias("band", "bits"))
             .withColumn("node", F.shiftrightunsigned("bits", 64 - depth)))
    # One row per node; there are about two for every subtrie_rows fingerprints of a band.
    slices = nodes.groupBy("band", "node").agg(
        F.ceil(F.count("*") / subtrie_rows).cast("int").alias("slices"))
    here, there = F.col("slice"), F.col("other")
    return (nodes.join(slices, ["band", "node"])
            .withColumn("slice", F.pmod(F.xxhash64("bits"), "slices").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .select("band", "node", F.least(here, there).alias("low"),
                    F.greatest(here, there).alias("high"),
                    F.signum(here - there).cast("int").alias("side"), "bits", "id"))


def close_links(prints: DataFrame, count: int, most: int,
                subtrie_rows: int = SUBTRIE_ROWS) -> DataFrame:
    """Edges ``a, b`` between the ids of close fingerprints, enough to connect them all.

    ``prints`` has ``count`` different ``bits``, each with an ``id``.
    """
    def traverse(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["bits"].to_numpy().view("u8")
        side, ids = rows["side"].to_numpy(), rows["id"].to_numpy()
        first, second = np.flatnonzero(side <= 0), np.flatnonzero(side > 0)
        same = bool((side == 0).all())
        first = first[np.argsort(values[first])]
        second = first if same else second[np.argsort(values[second])]
        root = np.arange(len(values))
        if len(first) and len(second):
            for i, j in close_pairs(values[first], values[second], most, same):
                join_roots(root, first[i], second[j])
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return (deal_subtries(prints, count, most, subtrie_rows)
            .groupBy("band", "node", "low", "high").applyInPandas(traverse, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group, for every row. Null and empty texts
    have fingerprint zero and are grouped like others. Rows without ``doc_id``
    take the group of equal fingerprints, if any of those has an id, and link
    nothing. Other columns are left out; ``doc_id`` is an integer.
    """
    spark = docs.sparkSession
    marked = store(fingerprints(docs, shingle_words), fresh_path(spark, "fingerprints"))
    prints = store(marked.groupBy("bits").agg(F.min(F.col("doc_id").cast("long")).alias("id")),
                   fresh_path(spark, "distinct-fingerprints"))
    known = prints.where("id is not null")
    links = store(close_links(known, known.count(), most_bits), fresh_path(spark, "close-links"))
    groups = connected_components(links)
    named = (prints.join(groups, prints["id"] == groups["node"], "left")
             .select("bits", F.coalesce("component", "id").alias("component_id")))
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
