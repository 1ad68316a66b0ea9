"""Allowing or blocking URLs by a few rules and by long lists of hosts.

A long list becomes a cascade of Bloom filters. The first filter holds the
listed hosts. Some hosts of the corpus pass it by chance; the second filter
holds exactly those, the third the listed hosts that pass the second by
chance, and so on until none is left. As the levels are built over every host
of the corpus, the number of the first filter that a host fails tells for
certain whether it is listed: URLs are judged exactly, without a join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import fresh_path
from recordflow.sources.tables import store

#: A level's filter is gathered at once and may have so many bytes: some 70 million hosts.
#: Longer lists are dealt out over several cascades.
LEVEL_BYTES = 64 << 20
BITS_PER_KEY = 8
PROBES = 5
#: At most so large a share of other keys passes a filter by chance.
CHANCE_HITS = 0.03


class Rule(NamedTuple):
    """``verdict`` for URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host`` and ``path`` in one string, and its verdict."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != "block"))
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
            for r in longest]
    return tuple(F.coalesce(*[F.when(fit, value(r)) for fit, r in zip(fits, longest)],
                            F.lit(None).cast("string"))
                 for value in (lambda r: r.host + r.path, lambda r: r.verdict))


def host_and_parents(host: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``; an empty host gives nothing."""
    labels = F.split(host, r"\.")
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))


def _probes(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each key in a level's filter, from two hashes of the key."""
    steps = np.arange(1 + level * PROBES, 1 + (level + 1) * PROBES, dtype="u8")
    mixed = first[:, None] + steps * (second[:, None] | np.uint64(1))
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0x9E3779B97F4A7C15) % np.uint64(bits)


class FilterCascade:
    """Exact membership of keys in a list, for all keys of the universe it was built on."""

    def __init__(self, levels: list[tuple[int, np.ndarray]]):
        self.levels = levels

    def passes(self, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        bits, words = self.levels[level]
        at = _probes(first, second, level, bits)
        return ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """A key is listed if the number of filters it passes in a row is odd."""
        listed = np.zeros(len(first), bool)
        left = np.arange(len(first))
        for level in range(len(self.levels)):
            left = left[self.passes(level, first[left], second[left])]
            listed[left] = level % 2 == 0
        return listed


def _hashes(key: str) -> list[Column]:
    return [F.xxhash64(F.lit(seed), key).alias(name) for seed, name in ((1, "first"), (2, "second"))]


def build_cascades(universe: DataFrame, listed: DataFrame,
                   level_bytes: int = LEVEL_BYTES) -> list[FilterCascade]:
    """Build filters over all ``key`` values of ``universe`` and ``listed``.

    Nulls and repeats don't matter. There are as many cascades as it takes to keep
    each level within about ``level_bytes``, and a key's hash tells which one knows it.
    """
    one = (universe.select("key", F.lit(0).alias("listed"))
           .unionByName(listed.select("key", F.lit(1).alias("listed"))).where("key is not null")
           .groupBy("key").agg((F.max("listed") == 1).alias("listed"))
           .select(*_hashes("key"), "listed"))
    keys = store(one, fresh_path(universe.sparkSession, "filter-keys"))
    on_list, others = keys.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    largest = max(on_list, others * CHANCE_HITS)
    shares = max(1, math.ceil(largest * BITS_PER_KEY / (8 * level_bytes)))
    share = F.pmod(F.shiftrightunsigned("second", 1), F.lit(shares))
    return [_build_cascade(keys.where(share == k)) for k in range(shares)]


def _build_cascade(keys: DataFrame) -> FilterCascade:
    """Each level's bits are set by Spark and gathered as words."""
    spark = keys.sparkSession
    cascade = FilterCascade([])
    while True:
        level = len(cascade.levels)
        held = keys.where(F.col("listed") == (level % 2 == 0))
        count = held.count()
        if not count:
            return cascade
        bits = 64 * math.ceil((count * BITS_PER_KEY + 64) / 64)

        @F.pandas_udf("array<long>")
        def probes(first: pd.Series, second: pd.Series) -> pd.Series:
            return pd.Series(list(_probes(first.to_numpy().view("u8"), second.to_numpy().view("u8"),
                                          level, bits).astype("i8")))

        words = (held.select(F.explode(probes("first", "second")).alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
                 .toPandas())
        filled = np.zeros(bits // 64, "i8")
        filled[words["word"]] = words["bits"]
        cascade.levels.append((bits, filled.view("u8")))
        shared = spark.sparkContext.broadcast(cascade.levels[level])

        @F.pandas_udf("boolean")
        def passes(first: pd.Series, second: pd.Series) -> pd.Series:
            one_level = FilterCascade([(0, None)] * level + [shared.value])
            return pd.Series(one_level.passes(level, first.to_numpy().view("u8"),
                                              second.to_numpy().view("u8")))

        # What this level holds passes it; of the others, only the chance hits go on.
        keys = store(keys.where(passes("first", "second")), fresh_path(spark, "filter-keys"))


def is_listed(spark: SparkSession, cascades: list[FilterCascade], keys: Column) -> Column:
    """Whether any string of the array ``keys`` is in the list behind the cascades."""
    shared = [spark.sparkContext.broadcast(cascade.levels) for cascade in cascades]

    @F.pandas_udf("boolean")
    def test(first: pd.Series, second: pd.Series) -> pd.Series:
        sizes = first.map(len).to_numpy()
        found = np.zeros(len(first), bool)
        if sizes.sum():
            one, two = (np.concatenate(x.to_numpy()).astype("i8").view("u8") for x in (first, second))
            share = (two >> np.uint64(1)) % np.uint64(len(shared))
            hits = np.zeros(len(one), bool)
            for k, levels in enumerate(shared):
                mine = np.flatnonzero(share == k)
                hits[mine] = FilterCascade(levels.value).contains(one[mine], two[mine])
            np.logical_or.at(found, np.repeat(np.arange(len(first)), sizes), hits)
        return pd.Series(found)

    return test(F.transform(keys, lambda k: F.xxhash64(F.lit(1), k)),
                F.transform(keys, lambda k: F.xxhash64(F.lit(2), k)))


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_hosts: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` ("allow" or "block") to every row.

    The longest fitting rule decides. Without one, a URL is blocked if its host
    or a parent domain of it is in ``blocked_hosts`` (a ``host`` column) and
    allowed otherwise. A null URL, or one without ``://``, has an empty host and
    path and is allowed. Other columns of ``pages`` stay, but for such as have
    the name of an added one.
    """
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    hosts = parts.select("host").distinct()
    universe = hosts.select(F.explode(host_and_parents(F.col("host"))).alias("key")).distinct()
    cascades = build_cascades(universe, blocked_hosts.select(F.col("host").alias("key")))
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    listed = is_listed(pages.sparkSession, cascades, host_and_parents(F.col("host")))
    return (parts.withColumns({"rule": rule, "verdict": verdict, "__listed": listed})
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("__listed"), "block")
                                              .otherwise("allow")))
            .drop("__listed"))
