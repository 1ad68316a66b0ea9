"""Operators over fetched records ``(source_key, record_offset, fetched_at, attrs)``.

None of them moves a record to the driver. Cleansing is a narrow projection;
dedupe shuffles on the record key, which spreads even a hot source over many
tasks because the offset is part of the key; profiling and discovery
aggregate partially before their shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions import cleanse
from recordflow.operators._util import broadcast_if_small, sorted_entries
from recordflow.schema import COMPANY_TABLE, EMAIL_FIELD, PHONE_FIELD


def _map_attrs(records: DataFrame, fn) -> DataFrame:
    return records.withColumn("attrs", cleanse.over_map(F.col("attrs"), fn))


def strip_control_chars(records: DataFrame) -> DataFrame:
    """Delete control characters (not tab, LF, CR or C1) from every value."""
    return _map_attrs(records, cleanse.strip_control_chars)


def repair_mojibake(records: DataFrame) -> DataFrame:
    """Undo one layer of UTF-8 misread as Latin-1 in every value."""
    return _map_attrs(records, cleanse.repair_mojibake)


def collapse_whitespace(records: DataFrame) -> DataFrame:
    """Trim every value and turn each white-space run into one space."""
    return _map_attrs(records, cleanse.collapse_whitespace)


def normalize_nulls(records: DataFrame, tokens: tuple[str, ...] = cleanse.NULL_TOKENS) -> DataFrame:
    """Turn whole-value null-like text into real nulls; keys are kept."""
    return _map_attrs(records, lambda v: cleanse.normalize_nulls(v, tokens))


def sanitize_records(records: DataFrame) -> DataFrame:
    """Cleanse every value: controls, mis-decoding, white space, null-likes."""
    return records.withColumn("attrs", cleanse.sanitize_map(F.col("attrs")))


def sanitize_columns(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Cleanse ordinary columns of a wide table in one projection.

    Strings go through the four cleansing steps; numbers and booleans become
    their text. Other columns are kept as they are.
    """
    chosen = set(cols) if cols is not None else None
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if chosen is not None and f.name not in chosen:
            out.append(c)
            continue
        t = f.dataType.typeName()
        if t == "string":
            out.append(cleanse.sanitize_value(c).alias(f.name))
        elif t in ("boolean", "byte", "short", "integer", "long", "decimal"):
            out.append(c.cast("string").alias(f.name))
        elif t in ("float", "double"):
            from recordflow.functions.jsontext import _js_number_text
            out.append(F.when(c.isNotNull(), _js_number_text(c.cast("double"))).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def attrs_digest(attrs: Column) -> Column:
    """A 64-bit hash of a record's attributes, whatever their order."""
    return F.xxhash64(F.to_json(sorted_entries(attrs), {"ignoreNullFields": "false"}))


# Spark reads no JSON name above 50,000 characters, so longer records are moved as maps.
JSON_TEXT_MAX_BYTES = 50_000


def _attrs_as_text(records: DataFrame) -> DataFrame:
    """Move ``attrs`` into the JSON text ``__text``, which takes about half a map's bytes.

    A record stays in ``attrs`` if its text may not give back the same map: if
    it is very long or holds U+FFFD, which stands for bytes that are no UTF-8.
    """
    text = F.col("__text")
    exact = (F.octet_length(text) <= JSON_TEXT_MAX_BYTES) & ~text.contains(cleanse.REPLACEMENT_CHAR)
    return (records.withColumn("__text", F.to_json("attrs"))
            .withColumns({"__text": F.when(exact, text), "attrs": F.when(~exact, F.col("attrs"))}))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One current row per ``(source_key, record_offset)``.

    The row with the latest ``fetched_at`` wins; among rows fetched at the
    same instant the one with the greatest :func:`attrs_digest` wins, so the
    choice is deterministic. ``copies`` counts the input rows of the pair and
    ``changed`` says whether their ``attrs`` differ.

    Windows keyed by the record key do this with one exchange and one sort, in
    which the attributes are JSON text. Digests are only taken of a pair whose
    texts differ, as equal maps can list their keys in another order. The key
    holds the offset, so a hot source still spreads over all tasks.
    """
    key = Window.partitionBy("source_key", "record_offset")
    latest_first = key.orderBy(F.col("fetched_at").desc())
    fetches = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    attrs = F.coalesce(F.from_json("__text", "map<string,string>"), F.col("attrs"))
    alike = ((F.count("__text").over(fetches) == F.col("copies"))
             & (F.min("__text").over(fetches) == F.max("__text").over(fetches)))
    before = (-F.col("__place")).alias("before")
    return (_attrs_as_text(records)
            .withColumn("__place", F.row_number().over(latest_first))
            .withColumn("copies", F.count(F.lit(1)).over(fetches))
            .withColumn("__alike", alike)
            .withColumn("__digest", F.when(~F.col("__alike"), attrs_digest(attrs)))
            .withColumn("__current", F.max(F.struct("fetched_at", "__digest", before)).over(key))
            .withColumn("changed", ~F.col("__alike")
                        & (F.min("__digest").over(key) != F.max("__digest").over(key)))
            .filter(before == F.col("__current.before"))
            .select("source_key", "record_offset", "fetched_at", attrs.alias("attrs"),
                    "copies", "changed"))


def current_records(records: DataFrame, digest: str | None = None) -> DataFrame:
    """:func:`dedupe_records` without its bookkeeping columns.

    Nothing is counted, so each task drops superseded rows before the shuffle.
    ``digest`` names a column for each record's :func:`attrs_digest`, which is known by then.
    """
    key = Window.partitionBy("source_key", "record_offset")
    ranked = key.orderBy(F.col("fetched_at").desc(), F.col("__digest").desc())
    extra = [F.col("__digest").alias(digest)] if digest else []
    return (records.withColumn("__digest", attrs_digest(F.col("attrs")))
            .withColumn("__rank", F.row_number().over(ranked))
            .filter(F.col("__rank") == 1)
            .select("source_key", "record_offset", "fetched_at", "attrs", *extra))


def field_columns(mappings: DataFrame, fields: Iterable[str],
                  source_table: str = COMPANY_TABLE) -> DataFrame:
    """Per source, the array of source columns mapped to each of ``fields``.

    One row per source with at least one mapping; column ``cols_<field>``.
    """
    fields = list(fields)
    m = mappings.filter(F.col("source_table") == source_table)
    aggs = [F.collect_set(F.when(F.col("destination_field") == f, F.col("source_column")))
            .alias(f"cols_{f}") for f in fields]
    return m.groupBy("source_key").agg(*aggs)


def _any_present(attrs: Column, cols: Column) -> Column:
    return F.coalesce(F.exists(cols, lambda c: F.try_element_at(attrs, c).isNotNull()), F.lit(False))


def filter_contactable(records: DataFrame, mappings: DataFrame,
                       sources: Iterable[str] | None = None,
                       source_table: str = COMPANY_TABLE,
                       required: Iterable[str] = (PHONE_FIELD, EMAIL_FIELD)) -> DataFrame:
    """Records that hold a non-null value for every ``required`` target field.

    By default a phone and an email. A field's columns are the ones the
    source's mappings send to it; sources without such mappings drop out.
    The small per-source rule table is broadcast after a size check, so the
    records are never shuffled.
    """
    required = list(required)
    rules = field_columns(mappings, required, source_table)
    if sources is not None:
        wanted = list(sources)
        records = records.filter(F.col("source_key").isin(wanted))
        rules = rules.filter(F.col("source_key").isin(wanted))
    joined = records.join(broadcast_if_small(rules), "source_key", "inner")
    keep = F.lit(True)
    for field in required:
        keep = keep & _any_present(F.col("attrs"), F.col(f"cols_{field}"))
    return joined.filter(keep).select(*records.columns)


def mapped_columns(mappings: DataFrame, source_table: str = COMPANY_TABLE) -> DataFrame:
    """Per source, the array of columns mapped to a non-null destination."""
    return (mappings
            .filter((F.col("source_table") == source_table) & F.col("destination_field").isNotNull())
            .groupBy("source_key")
            .agg(F.collect_set("source_column").alias("mapped_cols")))


def quarantine_reason(records: DataFrame, mappings: DataFrame,
                      source_table: str = COMPANY_TABLE) -> DataFrame:
    """Every record with a ``reason`` column: ``empty``, ``no_mapped_value`` or null.

    ``empty`` when every value is null, ``no_mapped_value`` when no key with a
    value has a mapped destination; null when the record can be delivered.
    """
    rules = broadcast_if_small(mapped_columns(mappings, source_table))
    joined = records.join(rules, "source_key", "left")
    empty = F.forall(F.map_values("attrs"), lambda v: v.isNull())
    has_mapped = _any_present(F.col("attrs"), F.col("mapped_cols"))
    reason = (F.when(empty, F.lit("empty"))
              .when(~has_mapped, F.lit("no_mapped_value")))
    return joined.withColumn("reason", reason).drop("mapped_cols")


def quarantine_records(records: DataFrame, mappings: DataFrame,
                       source_table: str = COMPANY_TABLE) -> DataFrame:
    """Records that cannot be delivered, with the reason."""
    return (quarantine_reason(records, mappings, source_table)
            .filter(F.col("reason").isNotNull())
            .select("source_key", "record_offset", "reason"))


def column_fill_rates(records: DataFrame) -> DataFrame:
    """Per source column: presence, raw and cleansed nulls, values cleansing alters."""
    cells = records.select(
        "source_key",
        F.explode("attrs").alias("source_column", "raw"))
    cells = cells.withColumn("clean", cleanse.sanitize_value(F.col("raw")))
    altered = F.col("raw").isNotNull() & (F.col("clean").isNull() | (F.col("clean") != F.col("raw")))
    return (cells.groupBy("source_key", "source_column")
            .agg(F.count(F.lit(1)).alias("present"),
                 F.count_if(F.col("raw").isNull()).alias("raw_null"),
                 F.count_if(F.col("clean").isNull()).alias("clean_null"),
                 F.count_if(altered).alias("changed"))
            .withColumn("fill_share",
                        (F.col("present") - F.col("clean_null")).cast("double") / F.col("present")))


def discover_columns(records: DataFrame) -> DataFrame:
    """Distinct column names per source, null values included, with row counts."""
    return (records.select("source_key", F.explode(F.map_keys("attrs")).alias("source_column"))
            .groupBy("source_key", "source_column")
            .agg(F.count(F.lit(1)).alias("records")))


def sample_per_source(records: DataFrame, n: int = 3,
                      sources: Iterable[str] | None = None) -> DataFrame:
    """Rows at the ``n`` smallest distinct offsets of each source (or of ``sources``).

    ``dense_rank() <= n`` lets Spark cut each partition to its own first ``n``
    offsets per source before the shuffle, so a large source does not move
    whole into one task.
    """
    if sources is not None:
        records = records.filter(F.col("source_key").isin(list(sources)))
    w = Window.partitionBy("source_key").orderBy("record_offset")
    first = (records.select("source_key", "record_offset")
             .withColumn("__rank", F.dense_rank().over(w))
             .filter(F.col("__rank") <= n)
             .select("source_key", "record_offset").distinct())
    # The offsets are found without the attributes, which only the sampled rows bring along.
    return records.join(broadcast_if_small(first), ["source_key", "record_offset"], "left_semi")
