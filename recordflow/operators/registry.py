"""The mapping registry: deduction, seeding, merging and admin edits.

The registry is small (one row per source column) but every operator here
is still a plain DataFrame job, so it can be rebuilt from any number of
discovered columns. Merges never change an existing row: deduction and the
curated seed only fill gaps, and admin edits are applied afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators._util import broadcast_if_small, with_scalars
from recordflow.schema import COMPANY_TABLE, MAPPING_COLUMNS, TARGET_DOMAIN
from recordflow.vocabulary import FALLBACK_CONFIDENCE, FALLBACK_FIELD

TRIPLE = ["source_key", "source_table", "source_column"]


def deduce_mappings(columns: DataFrame, rules: DataFrame) -> DataFrame:
    """Propose destination, overflow key and confidence per discovered column.

    ``rules`` holds ``(source_column, rule_order, destination_field,
    additional_info_key, confidence)``; the lowest ``rule_order`` among a
    name's rules wins. A matched metadata rule yields nulls on purpose, so the
    match flag, not ``coalesce``, decides the fallback.
    """
    best = (rules.groupBy("source_column")
            .agg(F.min_by(F.struct("destination_field", "additional_info_key", "confidence"),
                          "rule_order").alias("r")))
    joined = columns.join(broadcast_if_small(best), "source_column", "left")
    matched = F.col("r").isNotNull()
    return joined.select(
        "source_key", "source_column",
        F.when(matched, F.col("r.destination_field")).otherwise(F.lit(FALLBACK_FIELD))
        .alias("destination_field"),
        F.when(matched, F.col("r.additional_info_key")).alias("additional_info_key"),
        F.when(matched, F.col("r.confidence")).otherwise(F.lit(FALLBACK_CONFIDENCE))
        .alias("confidence"))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``__file_order``: the row's position in its stored files.

    Parquet exposes each row's file and index as hidden metadata, which
    keeps "first in file order" exact no matter how the scan is split.
    """
    return df.withColumn("__file_order", F.struct(F.col("_metadata.file_path"),
                                                  F.col("_metadata.row_index")))


def normalize_seed(seed: DataFrame) -> DataFrame:
    """Curated seed rows in registry form, first row winning per triple.

    ``seed`` must carry ``__file_order`` (see :func:`with_file_order`) or any
    orderable column of that name.
    """
    conf = F.col("confidence")
    row = F.struct(
        F.col("destination_domain"), F.col("destination_field"),
        F.when(F.col("destination_field") == "additionalInfo", F.col("additional_info_key"))
        .alias("additional_info_key"),
        F.when(conf.isNull() | (conf == "unmapped"), F.lit(None).cast("string")).otherwise(conf)
        .alias("confidence"),
        F.col("note"))
    first = seed.groupBy(*TRIPLE).agg(F.min_by(row, "__file_order").alias("r"))
    return first.select(*TRIPLE, "r.*", F.lit("seed").alias("origin"))


def merge_new_mappings(existing: DataFrame, proposed: DataFrame) -> DataFrame:
    """Insert proposed rows whose triple is absent; existing rows stay as they are.

    Applying it again to its own output adds nothing.
    """
    keep = existing.select(*MAPPING_COLUMNS)
    new = proposed.join(existing.select(*TRIPLE), TRIPLE, "left_anti").select(*MAPPING_COLUMNS)
    return keep.unionByName(new)


def override_mappings(mappings: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply admin edits in ``edit_id`` order.

    A field changes only when its ``set_`` flag is true, and then an explicit
    null clears it. Every edited mapping gets origin ``admin`` and the time of
    its last edit. Edits of unknown ids do nothing.
    """
    last_dest = F.max_by(F.struct(F.col("destination_field").alias("v")),
                         F.when(F.col("set_destination"), F.col("edit_id")))
    last_tf = F.max_by(F.struct(F.col("transform").alias("v")),
                       F.when(F.col("set_transform"), F.col("edit_id")))
    per_id = edits.groupBy("id").agg(
        last_dest.alias("__dest"), last_tf.alias("__tf"),
        F.max_by("edited_at", "edit_id").alias("__edited_at"))
    joined = mappings.join(per_id, "id", "left")
    hit = F.col("__edited_at").isNotNull()
    cols = []
    for c in mappings.columns:
        if c == "destination_field":
            cols.append(F.when(F.col("__dest").isNotNull(), F.col("__dest.v"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "transform":
            cols.append(F.when(F.col("__tf").isNotNull(), F.col("__tf.v"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "origin":
            cols.append(F.when(hit, F.lit("admin")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, F.col("__edited_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def select_mappings(mappings: DataFrame, source_key: str | None = None,
                    source_table: str | None = None, id: int | None = None) -> DataFrame:
    """Mappings matching the given filters, with their 1-based ``rank``.

    The order (source, table, column in binary order) is the one that decides
    which column wins when several feed one field.
    """
    m = mappings
    if source_key is not None:
        m = m.filter(F.col("source_key") == source_key)
    if source_table is not None:
        m = m.filter(F.col("source_table") == source_table)
    if id is not None:
        m = m.filter(F.col("id") == id)
    w = Window.partitionBy("source_key").orderBy("source_table", "source_column")
    if source_key is None:
        # Ranks must run across sources: a global order over a filtered registry.
        w = Window.orderBy("source_key", "source_table", "source_column")
    return m.withColumn("rank", F.row_number().over(w).cast("long"))


def deduced_registry_rows(deduced: DataFrame, source_table: str = COMPANY_TABLE,
                          domain: str = TARGET_DOMAIN) -> DataFrame:
    """Deduced proposals in registry form (origin ``deduced``)."""
    return deduced.select(
        "source_key", F.lit(source_table).alias("source_table"), "source_column",
        F.lit(domain).alias("destination_domain"), "destination_field",
        "additional_info_key", "confidence", F.lit("deduced").alias("origin"))


def merge_counts(proposed: DataFrame, existing: DataFrame) -> DataFrame:
    """One row: proposed triples a merge adds (``applied``) and finds present (``skipped``)."""
    triples = proposed.select(*TRIPLE).distinct()
    known = existing.select(*TRIPLE).distinct().withColumn("__known", F.lit(True))
    flagged = triples.join(known, TRIPLE, "left")
    return flagged.agg(F.count_if(F.col("__known").isNull()).alias("applied"),
                       F.count_if(F.coalesce(F.col("__known"), F.lit(False))).alias("skipped"))


def bootstrap_counts(sources: DataFrame, discovered: DataFrame, existing: DataFrame,
                     failed: DataFrame) -> DataFrame:
    """One row: sources processed, mappings applied, skipped, failed sources.

    ``discovered`` holds the discovered ``(source_key, source_table,
    source_column)`` triples; those already in ``existing`` are skipped.
    """
    counts = merge_counts(discovered, existing)
    n_sources = sources.select("source_key").distinct().agg(F.count(F.lit(1)).alias("sources_processed"))
    n_failed = (failed.join(sources.select("source_key").distinct(), "source_key", "left_semi")
                .select("source_key").distinct().agg(F.count(F.lit(1)).alias("failed_sources")))
    return (with_scalars(with_scalars(n_sources, counts), n_failed)
            .select("sources_processed", "applied", "skipped", "failed_sources"))
