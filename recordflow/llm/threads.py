"""Conversations from messages that quote each other.

Messages seldom name what they answer, but they quote it. Lines that start with
``>`` are split by their nesting into passages, and these into paragraphs and
lines, as an answer often quotes only a part or stands between quoted lines. The
hash of each finds the latest earlier message that wrote those words itself, and
the message that wrote most of the quote is what was answered. Of messages that
say the same, the one that quoted what is quoted beneath the passage comes first.
Following the answers up gives each message its conversation and its place; the
quotes, which would repeat what stands before, are left out.

All of it is Spark SQL. Messages and quotes are sorted by passage and time and
read in blocks of bounded size, so a popular phrase is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import fresh_path
from recordflow.sources.tables import store

#: The marks that quote a line, each with up to one space: "> > text", ">>text".
_MARKS = r"^((?:[ \t]?>)*)"


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, _MARKS, 1)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def _words(text: Column) -> Column:
    """A passage's words, whatever its case, spacing and punctuation."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def with_passages(messages: DataFrame, text: Column) -> DataFrame:
    """Add ``__runs``: runs of lines at one quote level, as ``(level, text, words)`` without the marks.

    ``words`` are those of each line.
    """
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        _level(line).alias("level"), F.regexp_replace(line, _MARKS + " ?", "").alias("text"),
        _words(line).alias("words")))
    level = lambda i: F.get("__lines", i)["level"]
    n = F.size("__lines")
    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: ~level(i).eqNullSafe(level(i - 1)))
    runs = F.transform("__starts", lambda start, k: F.struct(
        level(start).alias("level"),
        *(F.array_join(F.transform(
            F.slice("__lines", start + 1, F.coalesce(F.get("__starts", k + 1), n) - start),
            lambda line: line[field]), "\n").alias(field) for field in ("text", "words"))))
    return (messages.withColumn("__lines", lines).withColumn("__starts", starts)
            .withColumn("__runs", runs).drop("__lines", "__starts"))


def _at_level(level: Column | int) -> Column:
    """The words of each line that a message has at a quote level."""
    return F.array_join(F.transform(F.filter("__runs", lambda r: r["level"] == level),
                                    lambda r: r["words"]), "\n")


def _parts(level: Column | int) -> Column:
    """The runs that a message has at a quote level, their paragraphs and their lines, each once."""
    runs = F.transform(F.filter("__runs", lambda r: r["level"] == level), lambda r: r["words"])
    cut = lambda between: F.flatten(F.transform(runs, lambda text: F.split(text, between)))
    return F.array_distinct(F.concat(runs, cut("\n\n+"), cut("\n")))


def _in_one_line(words: Column) -> Column:
    return F.trim(F.regexp_replace(words, "\n+", " "))


def latest_originals(originals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add to each quote ``original``, the latest of its ``passage`` from before ``sent``, or null.

    Both tables have ``passage`` and ``sent``. What is sorted by the two is cut into
    blocks wherever a task's share ends; a quote without an original in its own
    block takes the last one of the blocks before.
    """
    spark = quotes.sparkSession
    # At equal times quotes come first, so that no message answers itself.
    rows = (quotes.withColumn("written", F.lit(False))
            .unionByName(originals.withColumn("written", F.lit(True)), allowMissingColumns=True))
    rows = store(rows.repartitionByRange("passage", "sent")
                 .withColumn("block", F.spark_partition_id()), fresh_path(spark, "passages"))
    original = F.when(F.col("written"), F.col("sent"))
    blocks = rows.groupBy("passage", "block").agg(F.max(original).alias("last"))
    before = F.max("last").over(Window.partitionBy("passage").orderBy("block")
                                .rowsBetween(Window.unboundedPreceding, -1))
    # Only passages that reach over a block's end have a row here, at most one for each block.
    carried = store(blocks.select("passage", "block", before.alias("before"))
                    .where("before is not null"), fresh_path(spark, "carried-originals"))
    here = F.max(original).over(Window.partitionBy("block", "passage").orderBy("sent", "written"))
    return (rows.withColumn("here", here).where("not written")
            .join(F.broadcast(carried), ["passage", "block"], "left")
            .select(*quotes.columns, F.coalesce("here", "before").alias("original")))


def link_quotes(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Thread messages by what they quote.

    ``messages`` has a unique ``message_id``, ``sent_at`` (anything that sorts by
    time) and ``text``. Passages are looked up within equal values of ``scope``, a
    column such as a mailing list, if one is named. Adds ``reply_to``, the
    ``message_id`` of the message found for the least nested quote, the latest if
    there are several (null: it opens a conversation), ``conversation_id``, the
    ``message_id`` of the opening message, ``depth``, the number of answers between
    the two, and ``own_text``, the text without quotes. A conversation in order is its rows by ``depth`` and ``sent_at``.

    A quote may be a part of a message, or several with answers between them, but
    at least half of the words quoted at its level must come from that message. A
    quote of a later message, or of none, links nothing. A null text is empty,
    and a row without ``message_id`` or ``sent_at`` stands alone, with a null
    ``conversation_id`` where it has no id. Of rows that repeat a ``message_id``,
    all get the same place. Other columns stay, but for such as have the name
    of an added one.
    """
    spark = messages.sparkSession
    kept = [c for c in messages.columns
            if c not in ("reply_to", "conversation_id", "depth", "own_text")]
    area = F.col(scope) if scope else F.lit(None).cast("string")
    split = with_passages(messages.select(*kept, area.alias("__scope")),
                          F.coalesce("text", F.lit("")))
    split = store(split.withColumn("own_text", F.trim(F.array_join(F.transform(
        F.filter("__runs", lambda r: r["level"] == 0), lambda r: r["text"]), "\n"),
        F.lit(" \t\r\n"))), fresh_path(spark, "split-messages"))
    sent = F.struct("sent_at", "message_id")
    known = split.where("message_id is not null and sent_at is not null")
    key = lambda words: F.when(F.col(words) != "", F.xxhash64("__scope", words))
    n_words = lambda words: F.when(F.col(words) == "", 0).otherwise(F.size(F.split(words, " ")))
    level = F.col("level")
    levels = F.array_distinct(F.transform("__runs", lambda r: r["level"]))
    said = (known.select("__runs", "__scope", sent.alias("sent"), F.explode(levels).alias("level"))
            .select("sent", "level", "__scope", _parts(level).alias("parts"),
                    _in_one_line(_at_level(level)).alias("all"),
                    _in_one_line(_at_level(level + 1)).alias("beneath"))
            .select("sent", "level", "__scope", "parts", n_words("all").alias("quoted_words"),
                    key("all").alias("all"), key("beneath").alias("beneath")))
    # All that stands at a level, the same together with what is quoted beneath it, and its parts.
    # Parts become rows of their own before they are hashed, so that each is read once.
    whole = lambda passage, closeness: F.struct(
        passage.alias("passage"), F.lit(closeness).alias("closeness"),
        F.lit(None).cast("string").alias("text"))
    part = lambda text: F.struct(F.lit(None).cast("long").alias("passage"), F.lit(0).alias("closeness"),
                                 text.alias("text"))
    with_beneath = F.when(F.col("all").isNotNull() & F.col("beneath").isNotNull(),
                          F.xxhash64("all", "beneath"))
    said = (said.select("sent", "level", "__scope", "quoted_words", F.explode(F.concat(
                F.array(whole(F.col("all"), 0), whole(with_beneath, 1)),
                F.transform("parts", part))).alias("part"))
            .select("sent", "level", "__scope", "quoted_words", "part.passage", "part.closeness",
                    _in_one_line(F.col("part.text")).alias("words"))
            .select("sent", "level", "quoted_words", "closeness",
                    F.coalesce("passage", key("words")).alias("passage"),
                    F.when(F.col("words").isNull(), F.col("quoted_words")).otherwise(n_words("words"))
                    .alias("words")))
    said = store(said.where("passage is not null"), fresh_path(spark, "quoted-parts"))
    originals = said.where("level = 0").select("sent", "passage").distinct()
    quotes = said.where("level > 0")
    # Each link points back in time, so no chain of answers closes on itself.
    links = (latest_originals(originals, quotes).where("original is not null")
             .groupBy("sent", "level", "original")
             .agg(F.max("closeness").alias("closeness"), F.sum("words").alias("words"),
                  F.max("quoted_words").alias("quoted_words"))
             .where("2 * words >= quoted_words")
             .groupBy(F.col("sent.message_id").alias("message_id"))
             .agg(F.max(F.struct(-F.col("level"), "closeness", "words", "original"))["original"]
                  ["message_id"].alias("reply_to")))
    # Every round doubles how far up a message sees, until all see their opening message.
    seen = store(links.select("message_id", "reply_to", F.col("reply_to").alias("top"),
                              F.lit(1).cast("long").alias("depth")), fresh_path(spark, "replies"))
    while True:
        above = seen.select(F.col("message_id").alias("top"), F.col("top").alias("higher"),
                            F.col("depth").alias("more"))
        joined = seen.join(above, "top", "left")
        if joined.where("higher is not null").isEmpty():
            break
        seen = store(joined.select("message_id", "reply_to", F.coalesce("higher", "top").alias("top"),
                                   (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
                     fresh_path(spark, "replies"))
    places = seen.withColumnRenamed("top", "__top")
    return (split.drop("__runs", "__scope").join(places, "message_id", "left")
            .select(*kept, "own_text", "reply_to",
                    F.coalesce("__top", "message_id").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0)).cast("long").alias("depth")))
