"""Finding benchmark passages in training documents, edited ones included.

Both sides are hashed with spaced seeds: a mask picks some of the words under
it and ignores the others, so a passage still gives equal hashes where its
changed words fall into a mask's gaps. Equal hashes only say where to look.
There the document and the benchmark item are laid side by side. The item is
found if at least four in five of all its words agree, and a part of it by the
longest stretch in which as many do. Items shorter than a mask are found word
for word.

All of it is Spark SQL. The benchmark's hashes are broadcast, in blocks of
bounded size however many there are, so documents are never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import fresh_path
from recordflow.sources.tables import store

#: Words under a mask that count (1) and that may differ (0).
MASKS = ("1101100111", "1110010111", "1011101011")
SPAN = 10
#: Benchmark hashes broadcast at a time; a row takes about 50 bytes.
BLOCK_SEEDS = 500_000
#: What a differing word costs a stretch of matching ones: four words in five must agree.
MISMATCH = -4


def text_words(text: Column) -> Column:
    """The lower-case words of a text: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seed(words: str, at: Column, mask: int) -> Column:
    """The hash of the words that a mask picks from position ``at`` on."""
    picked = [F.get(words, at + k) for k, bit in enumerate(MASKS[mask]) if bit == "1"]
    return F.xxhash64(F.lit(mask), *picked)


def _positions(words: str) -> Column:
    """A row for each position that a mask fits; none for a shorter text."""
    n = F.size(words)
    return F.explode(F.when(n >= SPAN, F.sequence(F.lit(0), n - SPAN)))


def _overlap(words: str, start: Column, item: str) -> Column:
    """Matching words of an item laid on a text at ``start``: ``best`` stretch and ``all``."""
    def step(seen: Column, k: Column) -> Column:
        match = F.get(words, start + k).eqNullSafe(F.get(item, k))
        score = seen["score"] + F.when(match, 1).otherwise(MISMATCH)
        matches = F.when(score < 0, 0).otherwise(seen["matches"] + match.cast("int"))
        return F.struct(F.greatest(score, F.lit(0)).alias("score"), matches.alias("matches"),
                        F.greatest(seen["best"], matches).alias("best"),
                        (seen["all"] + match.cast("int")).alias("all"))

    zero = F.struct(*[F.lit(0).alias(name) for name in ("score", "matches", "best", "all")])
    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), zero, step)


def _short_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Texts that hold an item too short for the masks, all its words in their order."""
    keyed = items.select("item_id", "item", F.xxhash64("item").alias("hash"))
    if keyed.count() <= BLOCK_SEEDS:
        keyed = F.broadcast(keyed)
    lengths = [n for n, in items.select(F.size("item")).distinct().collect()]  # under ten

    def hashes(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1)))
        return F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, n)))

    none = F.array().cast("array<long>")
    found = F.array_distinct(F.flatten(F.array(none, *[F.coalesce(hashes(n), none) for n in lengths])))
    return (texts.select("doc_id", F.explode(found).alias("hash")).join(keyed, "hash")
            .select("doc_id", "item_id", F.size("item").alias("matched_words"),
                    F.size("item").alias("item_words")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 12,
                       least_item_words: int = 4) -> DataFrame:
    """Documents that hold a benchmark item, or a long enough part of one.

    Returns ``doc_id``, ``item_id``, ``matched_words`` and ``item_words`` for each
    document and item that agree in at least four in five of the item's words, or
    in a stretch of at least ``least_words`` matching words. Items of under ten words
    must agree in all of them, and those of under ``least_item_words``, which any
    text may hold by chance, and null texts match nothing. Of repeated rows, each pair comes once; rows
    without ``doc_id`` or ``item_id`` count as one document or item. Other
    columns are left out.
    """
    everything = store(benchmark.select("item_id", text_words("text").alias("item"))
                       .where(F.size("item") >= least_item_words).distinct(),
                       fresh_path(docs.sparkSession, "benchmark-words"))
    items, short = (everything.where(F.size("item") >= SPAN), everything.where(F.size("item") < SPAN))
    seeds = items.select("item_id", "item", _positions("item").alias("item_at"))
    seeds = reduce(DataFrame.union, [seeds.select(
        _seed("item", F.col("item_at"), m).alias("seed"), F.lit(m).alias("mask"), "item_at",
        F.when(F.col("item_at") > 0, _seed("item", F.col("item_at") - 1, m)).alias("seed_before"),
        F.xxhash64("item_id", "item").alias("item_key")) for m in range(len(MASKS))])
    texts = docs.select("doc_id", text_words("text").alias("words"))
    at = F.col("at")
    hashed = (texts.select("doc_id", "words", _positions("words").alias("at"))
              .select("doc_id", "words", "at", F.explode(F.array(
                  *[_seed("words", at, m) for m in range(len(MASKS))])).alias("seed")))
    before = reduce(lambda other, m: F.when(F.col("mask") == m, _seed("words", at - 1, m))
                    .otherwise(other), range(len(MASKS)), F.lit(None).cast("long"))
    # One hit tells as much as a row of them: keep the first of those that follow each other.
    first = (at == 0) | F.col("seed_before").isNull() | (before != F.col("seed_before"))
    blocks = max(1, math.ceil(seeds.count() / BLOCK_SEEDS))
    found = []
    for block in range(blocks):
        mine = F.pmod("item_key", F.lit(blocks)) == block
        hits = hashed.join(F.broadcast(seeds.where(mine)), "seed").where(first)
        keyed = items.withColumn("item_key", F.xxhash64("item_id", "item")).where(mine)
        found.append(hits.join(F.broadcast(keyed), "item_key").select(
            "doc_id", "item_id", F.size("item").alias("item_words"),
            _overlap("words", at - F.col("item_at"), "item").alias("overlap")))
    whole = 5 * F.col("overlap.all") >= 4 * F.col("item_words")
    matched = (reduce(DataFrame.union, found)
               .where(whole | (F.col("overlap.best") >= least_words))
               .select("doc_id", "item_id", F.when(whole, F.col("overlap.all"))
                       .otherwise(F.col("overlap.best")).alias("matched_words"), "item_words"))
    if not short.isEmpty():
        matched = matched.union(_short_items(texts, short))
    return (matched
            .groupBy("doc_id", "item_id")
            .agg(F.max("matched_words").alias("matched_words"),
                 F.max("item_words").alias("item_words")))
