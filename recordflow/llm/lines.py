"""Dropping a site's boilerplate lines from its pages.

A line is boilerplate on the sites that repeat it: menus, notices and mottos
stand on a large share of a host's pages, whereas a sentence that many hosts
quote once is text. So lines are counted by host, as pages that contain them,
and compared with the host's number of pages. Copies of a page, near ones
included, count as one: an article is no boilerplate for being copied. Whether
pages are near copies shows in what they have beside the lines that many pages
repeat, so pages with a long menu and a short text of their own are none. All of
it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import fresh_path
from recordflow.sources.tables import store

#: Boilerplate lists of up to this size are broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
#: Runs of words by which near copies of a page are known.
SAMPLE = 64


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _key(line: Column) -> Column:
    """The hash of a line without the white space around it; null for a blank line."""
    trimmed = F.trim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _runs(text: str) -> Column:
    """The hashes of a text's runs of three words, each once."""
    # An array of one hands the words to a lambda, so that they are split once.
    return F.transform(F.array(F.split(F.lower(text), r"\s+")), lambda w: F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 2, F.lit(1))),
                    lambda k: F.xxhash64(F.slice(w, k, 3)))))[0]


def _smallest(runs: Column) -> Column:
    """The smallest hashes: much the same for near copies."""
    return F.slice(F.array_sort(runs), 1, SAMPLE)


def _small(table: DataFrame) -> DataFrame:
    """A stored table of hosts and hashes, to be broadcast if its size allows."""
    return F.broadcast(table) if 50 * table.count() <= BROADCAST_BYTES else table


def boilerplate_lines(docs: DataFrame, host: str, most_ratio: float, least_pages: int) -> DataFrame:
    """Each host's boilerplate as one row: the host and ``lines``, an array of line hashes.

    Pages with the same text are one page. Lines that ``least_pages`` pages repeat
    are set aside; if seven eighths of a page's other text also stand on other pages
    of the host it is a near copy, and counts as one page divided by the number of
    those. A page without any other text is judged by all of its lines.
    """
    spark = docs.sparkSession
    pages = docs.where(F.col(host).isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64("text").alias("page"), "text")
    lines = (pages.select("host", "page", F.explode(F.array_distinct(F.transform(
        _lines("text"), _key))).alias("line")).where("line is not null"))
    often = store(lines.distinct().groupBy("host", "line").agg(F.count("*").alias("found"))
                  .where(F.col("found") >= least_pages),
                  fresh_path(spark, "repeated-lines"))
    # Only pages with such lines can change what follows; on most hosts they are few.
    shared = store(lines.join(_small(often.drop("found")), ["host", "line"]).distinct(),
                   fresh_path(spark, "pages-of-repeated-lines"))
    some = store(shared.select("host", "page").distinct(), fresh_path(spark, "pages-with-repeats"))
    parts = (pages.join(_small(some), ["host", "page"], "left_semi")
             .select("host", "page", F.explode(_lines("text")).alias("text"))
             .select("host", "page", _key(F.col("text")).alias("line"), "text")
             .where("line is not null")
             .join(_small(often), ["host", "line"], "left"))
    # A page's smallest hashes are among those of its lines. Copies add nothing to a set.
    part = F.struct(F.col("found").isNotNull().alias("often"), _smallest(_runs("text")).alias("runs"))
    own = F.filter("parts", lambda part: ~part["often"])
    chosen = F.transform(F.when(F.size(own) > 0, own).otherwise(F.col("parts")),
                         lambda part: part["runs"])
    runs = store(parts.groupBy("host", "page").agg(F.collect_set(part).alias("parts"))
                 .select("host", "page", F.explode(_smallest(F.array_distinct(F.flatten(chosen))))
                         .alias("run")), fresh_path(spark, "page-samples"))
    # The lines set aside tell how often their runs occur, each looked at once.
    aside = (parts.where("found is not null").groupBy("host", "line")
             .agg(F.first("text").alias("text"), F.first("found").alias("found"))
             .select("host", F.explode(_runs("text")).alias("run"), "found"))
    copied = store(runs.select("host", "run", F.lit(1).cast("long").alias("found")).unionByName(aside)
                   .groupBy("host", "run").agg(F.sum("found").alias("copies")).where("copies > 1")
                   .join(runs.select("host", "run").distinct(), ["host", "run"], "left_semi"),
                   fresh_path(spark, "copied-runs"))
    counts = F.array_sort(F.collect_list(F.coalesce("copies", F.lit(1))))
    weights = store(runs.join(_small(copied), ["host", "run"], "left").groupBy("host", "page")
                    .agg(counts.alias("copies"))
                    .select("host", "page", (1 / F.get("copies", F.floor(F.size("copies") / 8)
                                                       .cast("int"))).alias("weight")),
                    fresh_path(spark, "page-weights"))
    totals = (pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
              .join(weights.groupBy("host").agg(F.sum(1 - F.col("weight")).alias("copies")), "host")
              .select("host", (F.col("pages") - F.col("copies")).alias("pages")))
    # Rounded, so that the order of summing decides nothing.
    return (shared.join(_small(weights), ["host", "page"]).groupBy("host", "line")
            .agg(F.round(F.sum("weight"), 6).alias("found"))
            .where(F.col("found") >= least_pages).join(totals, "host")
            .where(F.col("found") > F.round(most_ratio * F.col("pages"), 6))
            .groupBy(F.col("host").alias(host)).agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, host: str = "source", most_ratio: float = 0.02,
                     least_pages: int = 5) -> DataFrame:
    """Remove from ``text`` the lines on over ``most_ratio`` of the host's pages.

    A line must stand on ``least_pages`` pages at least to count as boilerplate;
    white space around it doesn't matter, and blank lines stay. Adds
    ``lines_dropped`` (long). Texts may end up empty. Null texts stay null, rows
    without a host stay as they are, and copies and near copies of a page count
    as one page. All other columns stay, but for one named ``lines_dropped``.
    """
    found = store(boilerplate_lines(docs, host, most_ratio, least_pages)
                  .withColumnsRenamed({host: "__host", "lines": "__drop"}),
                  fresh_path(docs.sparkSession, "boilerplate"))
    hosts, lines = found.agg(F.count("*"), F.sum(F.size("__drop"))).first()
    if 100 * hosts + 8 * (lines or 0) <= BROADCAST_BYTES:
        found = F.broadcast(found)
    kept = F.filter(_lines("text"), lambda line: ~F.coalesce(
        F.array_contains("__drop", _key(line)), F.lit(False)))
    marked = (docs.join(found, docs[host] == found["__host"], "left")
              .withColumn("__kept", F.when(F.col("__drop").isNotNull(), kept)))
    return (marked
            .withColumn("lines_dropped", F.coalesce(
                F.size(_lines("text")) - F.size(F.col("__kept")), F.lit(0)).cast("long"))
            .withColumn("text", F.coalesce(F.array_join("__kept", "\n"), "text"))
            .select(*[c for c in docs.columns if c != "lines_dropped"], "lines_dropped"))
