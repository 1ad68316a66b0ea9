"""Bootstrap the mapping registry from the catalog and a sample of each source.

refresh catalog → sample the first rows of each listed source → discover
columns → deduce destinations → add only mappings that do not exist yet.
Existing rows are never changed, so curated or admin-edited mappings
survive any number of bootstraps, and a second run adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow import vocabulary
from recordflow.operators import records as rc
from recordflow.operators._util import broadcast_if_small
from recordflow.operators import registry
from recordflow.schema import COMPANY_TABLE
from recordflow.sources import catalog, feed
from recordflow.sources.tables import store


@dataclass
class BootstrapResult:
    catalog: DataFrame
    registry: DataFrame
    summary: DataFrame


def discover(records: DataFrame, cat: DataFrame, failed: DataFrame, sample_size: int = 3,
             source_table: str = COMPANY_TABLE) -> DataFrame:
    """Distinct ``(source_key, source_table, source_column)`` of each listed source's sample."""
    usable = (records.join(broadcast_if_small(cat.select("source_key")), "source_key", "left_semi")
              .join(broadcast_if_small(failed), "source_key", "left_anti"))
    sample = rc.sample_per_source(usable, sample_size)
    return (rc.discover_columns(sample).select("source_key", "source_column")
            .withColumn("source_table", F.lit(source_table)))


def _merge_and_count(spark: SparkSession, cat: DataFrame, discovered: DataFrame,
                     mappings: DataFrame, failed: DataFrame, rules: DataFrame | None,
                     source_table: str) -> tuple[DataFrame, DataFrame]:
    deduced = registry.deduce_mappings(discovered, rules if rules is not None
                                       else vocabulary.rules_frame(spark))
    proposals = registry.deduced_registry_rows(deduced, source_table)
    merged = registry.merge_new_mappings(mappings, proposals)
    summary = registry.bootstrap_counts(cat, discovered, mappings, failed)
    return merged, summary


def plan_bootstrap(spark: SparkSession, listings: DataFrame, records: DataFrame,
                   mappings: DataFrame, pages: DataFrame, sample_size: int = 3,
                   rules: DataFrame | None = None,
                   source_table: str = COMPANY_TABLE) -> BootstrapResult:
    """The bootstrap as lazy DataFrames (nothing is stored)."""
    cat = catalog.refresh_catalog(listings, source_table)
    failed = feed.failed_at_start(pages)
    discovered = discover(records, cat, failed, sample_size, source_table)
    merged, summary = _merge_and_count(spark, cat, discovered, mappings, failed, rules,
                                       source_table)
    return BootstrapResult(catalog=cat, registry=merged, summary=summary)


def run_bootstrap(spark: SparkSession, listings: DataFrame, records: DataFrame,
                  mappings: DataFrame, pages: DataFrame, out_dir: str,
                  sample_size: int = 3, rules: DataFrame | None = None,
                  source_table: str = COMPANY_TABLE) -> BootstrapResult:
    """Run the bootstrap and store catalog, registry and summary under ``out_dir``.

    The catalog and the discovered columns are stored first, so the sample
    of the records is read once and the registry and the summary are both
    built from the stored, small discovery.
    """
    cat = store(catalog.refresh_catalog(listings, source_table), f"{out_dir}/catalog")
    failed = store(feed.failed_at_start(pages), f"{out_dir}/failed_sources")
    discovered = store(discover(records, cat, failed, sample_size, source_table),
                       f"{out_dir}/discovered")
    merged, summary = _merge_and_count(spark, cat, discovered, mappings, failed, rules,
                                       source_table)
    return BootstrapResult(catalog=cat, registry=store(merged, f"{out_dir}/registry"),
                           summary=store(summary, f"{out_dir}/summary"))
