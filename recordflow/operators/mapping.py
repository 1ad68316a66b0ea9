"""Mapping records onto the target schema.

The mapping registry is turned into one small *rule row* per source: for each
plain target field, the candidate source columns in descending binary name
order; for each JSON field, the ``(column, name)`` entries in ascending
order. The rule table is broadcast after a size check and joined to the
records by source, so mapping never shuffles the records, and a hot source
costs nothing extra.

Precedence follows the registry's listing order: when several columns feed
one field, the last non-null column by name wins, so ``phone2`` beats
``phone`` unless ``phone2`` is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators._util import broadcast_if_small
from recordflow.operators.records import current_records, sanitize_records
from recordflow.schema import (COMPANY_TABLE, EMAIL_FIELD, JSON_FIELDS, PHONE_FIELD,
                               PLAIN_FIELDS, TARGET_FIELDS)


class InvalidMappingError(ValueError):
    """Raised when a mapping names a destination outside the target schema."""


def mapping_rules(mappings: DataFrame, source_table: str = COMPANY_TABLE,
                  plain_fields=PLAIN_FIELDS, json_fields=JSON_FIELDS) -> DataFrame:
    """One rule row per source with mappings (see the module docstring)."""
    m = mappings.filter(F.col("source_table") == source_table)
    dest = F.col("destination_field")
    aggs = [F.sort_array(F.collect_list(F.when(dest == f, F.col("source_column"))), asc=False)
            .alias(f"cand_{f}") for f in plain_fields]
    aggs += [F.array_sort(F.collect_list(F.when(
                dest == f, F.struct(F.col("source_column").alias("col"),
                                    F.coalesce(F.col("additional_info_key"),
                                               F.col("source_column")).alias("name")))))
             .alias(f"json_{f}") for f in json_fields]
    return m.groupBy("source_key").agg(*aggs)


def _last_non_null(attrs: Column, candidates: Column) -> Column:
    values = F.transform(candidates, lambda c: F.try_element_at(attrs, c))
    return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(1))


def _json_values(attrs: Column, entries: Column) -> Column:
    """The ``(name, value)`` pairs of the JSON field's entries with a value, in entry order."""
    return F.filter(
        F.transform(entries, lambda e: F.struct(e["name"].alias("name"),
                                                F.try_element_at(attrs, e["col"]).alias("value"))),
        lambda x: x["value"].isNotNull())


def _json_object(present: Column) -> Column:
    """Compact JSON object of :func:`_json_values`.

    A repeated name keeps its first position and its last value; no entries
    gives null rather than ``{}``.
    """
    names = F.array_distinct(F.transform(present, lambda x: x["name"]))
    values = F.transform(
        names, lambda n: F.element_at(F.filter(present, lambda x: x["name"] == n), -1)["value"])
    obj = F.to_json(F.map_from_arrays(names, values))
    return F.when(F.size(present) > 0, obj)


def _find_json_values(joined: DataFrame) -> DataFrame:
    """Replace the joined rules' JSON entries by the record's own names and values.

    :func:`_json_object` reads the pairs once for every name, in a lambda, where
    an expression is evaluated anew each time. As columns they are looked up once.
    """
    return joined.withColumns({f"json_{f}": _json_values(F.col("attrs"), F.col(f"json_{f}"))
                               for f in JSON_FIELDS})


def _with_rules(records: DataFrame, mappings: DataFrame, source_table: str) -> DataFrame:
    rules = broadcast_if_small(mapping_rules(mappings, source_table))
    return records.join(rules, "source_key", "left")


def _target_columns(attrs: Column) -> list[Column]:
    """The 20 target fields from ``attrs`` and the rule columns of :func:`_find_json_values`."""
    cols = []
    for f in TARGET_FIELDS:
        if f in JSON_FIELDS:
            cols.append(_json_object(F.col(f"json_{f}")).alias(f))
        else:
            cols.append(_last_non_null(attrs, F.col(f"cand_{f}")).alias(f))
    return cols


def map_fields(records: DataFrame, mappings: DataFrame,
               source_table: str = COMPANY_TABLE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key columns plus all 20 target fields, computed from the record's attrs.

    Columns named in ``keep`` are carried through unchanged.
    """
    joined = _find_json_values(_with_rules(records, mappings, source_table))
    return joined.select("source_key", "record_offset", *_target_columns(F.col("attrs")), *keep)


def _has_value(attrs: Column, cols: Column) -> Column:
    return F.coalesce(F.exists(cols, lambda c: F.try_element_at(attrs, c).isNotNull()),
                      F.lit(False))


def _reachable(attrs: Column) -> Column:
    """Whether a record joined with its rules has both a phone and an email."""
    return (_has_value(attrs, F.col(f"cand_{PHONE_FIELD}"))
            & _has_value(attrs, F.col(f"cand_{EMAIL_FIELD}")))


def map_contactable(records: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Target fields of the records that carry both a phone and an email.

    ``rules`` is :func:`mapping_rules` output (broadcast by the caller after a
    size check). One join with it serves both the contactable test, on the
    columns mapped to the phone and email fields, and the mapping itself.
    """
    attrs = F.col("attrs")
    reachable = records.join(rules, "source_key", "inner").filter(_reachable(attrs))
    return _find_json_values(reachable).select("source_key", "record_offset",
                                               *_target_columns(attrs), *keep)


def route_records(records: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Contactable records with their target fields, and the invalid ones without any.

    ``records`` has a flag ``valid`` and null ``attrs`` where it is false.
    ``outcome`` is ``saved`` or ``rejected``; valid records that can't be
    contacted are left out.
    """
    attrs = F.col("attrs")
    outcome = F.when(~F.col("valid"), "rejected").when(_reachable(attrs), "saved")
    return (records.join(rules, "source_key", "left").withColumn("outcome", outcome)
            .where("outcome is not null")
            .transform(_find_json_values)
            .select("source_key", "record_offset", "outcome", *_target_columns(attrs), *keep))


def apply_mappings(records: DataFrame, mappings: DataFrame,
                   source_table: str = COMPANY_TABLE) -> DataFrame:
    """Target fields of cleansed, deduplicated records (one row per record)."""
    return map_fields(records, mappings, source_table)


def pack_json_fields(records: DataFrame, mappings: DataFrame,
                     source_table: str = COMPANY_TABLE) -> DataFrame:
    """Only the JSON overflow fields of each record."""
    joined = _find_json_values(_with_rules(records, mappings, source_table))
    return joined.select("source_key", "record_offset",
                         *[_json_object(F.col(f"json_{f}")).alias(f)
                           for f in JSON_FIELDS])


def validate_mappings(mappings: DataFrame, target_fields=TARGET_FIELDS) -> DataFrame:
    """Mappings whose destination is not a field of the target schema."""
    return (mappings
            .filter(F.col("destination_field").isNotNull()
                    & ~F.col("destination_field").isin(list(target_fields)))
            .select("id", "source_key", "source_column", "destination_field"))


def usable_mappings(mappings: DataFrame, on_invalid: str = "quarantine",
                    target_fields=TARGET_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split the registry into mappings delivery may use and refused ones.

    ``on_invalid='fail'`` raises :class:`InvalidMappingError` when any
    mapping is refused; ``'quarantine'`` returns the refused rows beside the
    usable ones so the caller can store them.
    """
    bad = mappings.filter(F.col("destination_field").isNotNull()
                          & ~F.col("destination_field").isin(list(target_fields)))
    if on_invalid == "fail":
        refused = sorted(r[0] for r in bad.select("destination_field").distinct().collect())
        if refused:
            raise InvalidMappingError(f"destinations outside the target schema: {refused}")
        return mappings, bad
    good = mappings.filter(F.col("destination_field").isNull()
                           | F.col("destination_field").isin(list(target_fields)))
    return good, bad


def build_target_records(records: DataFrame, mappings: DataFrame,
                         on_invalid: str = "quarantine",
                         source_table: str = COMPANY_TABLE,
                         refused_path: str | None = None) -> DataFrame:
    """Contactable leads, cleansed and in the target schema.

    dedupe → sanitize → contactable filter → field mapping. Mappings to a
    destination outside the target schema either fail the job or are left
    out (see :func:`usable_mappings`) and stored under ``refused_path``.
    """
    good, refused = usable_mappings(mappings, on_invalid)
    if refused_path:
        refused.write.mode("overwrite").parquet(refused_path)
    rules = broadcast_if_small(mapping_rules(good, source_table))
    # Records of sources without mappings cannot be contactable: drop them
    # before the dedupe shuffle rather than after it.
    clean = sanitize_records(current_records(
        records.join(rules.select("source_key"), "source_key", "left_semi")))
    return map_contactable(clean, rules)


def mapping_coverage(discovered: DataFrame, mappings: DataFrame,
                     source_table: str = COMPANY_TABLE) -> DataFrame:
    """Per source with records: mapped, unmapped, missing and stale column counts."""
    reg = (mappings.filter(F.col("source_table") == source_table)
           .select("source_key", "source_column",
                   F.col("destination_field").isNotNull().alias("has_dest")))
    cols = discovered.select("source_key", "source_column").distinct()
    seen_keys = cols.select("source_key").distinct()
    flagged = cols.withColumn("__in_records", F.lit(True)).join(
        reg.withColumn("__in_reg", F.lit(True)), ["source_key", "source_column"], "full_outer")
    per = flagged.groupBy("source_key").agg(
        F.count_if(F.col("__in_records") & F.col("__in_reg") & F.col("has_dest")).alias("mapped"),
        F.count_if(F.col("__in_records") & F.col("__in_reg") & ~F.col("has_dest")).alias("unmapped"),
        F.count_if(F.col("__in_records") & F.col("__in_reg").isNull()).alias("missing"),
        F.count_if(F.col("__in_records").isNull() & F.col("__in_reg")).alias("stale"))
    return per.join(seen_keys, "source_key", "inner")


def preview_mappings(records: DataFrame, before: DataFrame, after: DataFrame,
                     source_table: str = COMPANY_TABLE) -> DataFrame:
    """Every target value that differs between two versions of the registry.

    One row per record and field with the value ``before`` and ``after``; a
    record that only one version makes contactable has nulls on the other side.
    Sources whose rules are equal are dropped first. The others' records are
    read and moved once, and of each only the fields whose rules differ are
    computed, unless the record starts or stops being contactable.
    """
    old, new = (mapping_rules(usable_mappings(m)[0], source_table) for m in (before, after))
    names = [c for c in old.columns if c != "source_key"]
    rules = (old.select("source_key", F.struct(*names).alias("old"))
             .join(new.select("source_key", F.struct(*names).alias("new")), "source_key", "full_outer")
             .where(~F.col("old").eqNullSafe(F.col("new"))))
    rules = broadcast_if_small(rules)
    clean = sanitize_records(current_records(
        records.join(rules.select("source_key"), "source_key", "left_semi")))
    attrs = F.col("attrs")

    def contactable(version: str) -> Column:
        return (_has_value(attrs, F.col(version)[f"cand_{PHONE_FIELD}"])
                & _has_value(attrs, F.col(version)[f"cand_{EMAIL_FIELD}"]))

    def value(version: str, field: str) -> Column:
        found = (_json_object(_json_values(attrs, F.col(version)[f"json_{field}"]))
                 if field in JSON_FIELDS
                 else _last_non_null(attrs, F.col(version)[f"cand_{field}"]))
        return F.when(F.col(f"{version}_sent"), found)

    def change(field: str) -> Column:
        rule = f"json_{field}" if field in JSON_FIELDS else f"cand_{field}"
        may_differ = ((F.col("old_sent") != F.col("new_sent"))
                      | ~F.col("old")[rule].eqNullSafe(F.col("new")[rule]))
        return F.when(may_differ, F.struct(F.lit(field).alias("field"),
                                           value("old", field).alias("before"),
                                           value("new", field).alias("after")))

    sent = (clean.join(rules, "source_key")
            .withColumn("old_sent", contactable("old")).withColumn("new_sent", contactable("new"))
            .where("old_sent or new_sent"))
    return (sent.select("source_key", "record_offset",
                        F.explode(F.array_compact(F.array(*map(change, TARGET_FIELDS)))).alias("c"))
            .select("source_key", "record_offset", "c.*")
            .where(~F.col("before").eqNullSafe(F.col("after"))))


def overwritten_values(records: DataFrame, mappings: DataFrame,
                       source_table: str = COMPANY_TABLE) -> DataFrame:
    """How often columns that share a target field give it its value or lose theirs.

    ``filled`` counts rows with a value in the column, ``won`` those where it
    becomes the field's, ``lost`` those where another column's different value
    does. Only the columns concerned are cleansed, and the counts are added up
    in each task before they are moved.
    """
    used = (usable_mappings(mappings)[0]
            .where((F.col("source_table") == source_table)
                   & F.col("destination_field").isin(list(PLAIN_FIELDS))))
    shared = (used.groupBy("source_key", "destination_field")
              .agg(F.sort_array(F.collect_set("source_column"), asc=False).alias("columns"))
              .where(F.size("columns") > 1)
              .groupBy("source_key")
              .agg(F.collect_list(F.struct("destination_field", "columns")).alias("shared")))
    joined = records.join(broadcast_if_small(shared), "source_key")
    wanted = F.flatten(F.col("shared.columns"))
    clean = sanitize_records(joined.withColumn("attrs", F.map_filter(
        "attrs", lambda column, value: value.isNotNull() & F.array_contains(wanted, column))))
    # The columns with a value, the one that wins first.
    filled = F.transform("shared", lambda s: F.struct(
        s["destination_field"].alias("destination_field"),
        F.filter(F.transform(s["columns"], lambda c: F.struct(
            c.alias("source_column"), F.try_element_at("attrs", c).alias("value"))),
            lambda v: v["value"].isNotNull()).alias("values")))
    fields = clean.select("source_key", F.explode(filled).alias("f")).select("source_key", "f.*")
    values = fields.select("source_key", "destination_field",
                           F.get("values", F.lit(0))["value"].alias("winner"),
                           F.posexplode("values").alias("place", "v"))
    return (values.groupBy("source_key", F.col("v.source_column").alias("source_column"),
                           "destination_field")
            .agg(F.count("*").alias("filled"), F.count_if(F.col("place") == 0).alias("won"),
                 F.count_if((F.col("place") > 0) & (F.col("v.value") != F.col("winner")))
                 .alias("lost")))
