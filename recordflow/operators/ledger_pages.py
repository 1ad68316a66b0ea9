"""A stored error ledger whose pages are found by counting, not by sorting.

The ledger is written once in id order, cut into parts of bounded size, with a
small table beside it that counts each part's errors by run, source and state.
Those counts tell which parts hold a page, however deep it lies and whatever the
filters are, so that reading one page opens a few parts and writes nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from recordflow.operators._util import with_scalars
from recordflow.operators.ledger import filter_errors
from recordflow.sources.tables import store

#: The column that names a row's part, and the folder it lies in.
PART = "ledger_part"


def store_ledger(errors: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write ``errors`` and their counts under ``path``, a folder of their own.

    Parts hold about ``rows_per_part`` rows. Rows that share an id are in one part,
    and those without an id come first. Write the ledger anew, under a new path,
    after it has changed.
    """
    parts = max(math.ceil(errors.count() / rows_per_part), 1)
    ordered = (errors.repartitionByRange(parts, "id").withColumn(PART, F.spark_partition_id())
               .sortWithinPartitions(PART, "id"))
    rows = store(ordered, f"{path}/rows", partition_by=(PART,))
    store(rows.groupBy(PART, "run_id", "source_key", "resolved").agg(F.count("*").alias("errors")),
          f"{path}/counts")
    # A ledger without errors has no part to read its columns from.
    store(errors.limit(0), f"{path}/columns")


def stored_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`store_ledger` wrote, with the part of each."""
    columns = spark.read.parquet(f"{path}/columns").schema
    return (spark.read.schema(StructType(columns.fields).add(PART, IntegerType()))
            .parquet(f"{path}/rows"))


def page_stored_errors(spark: SparkSession, path: str, limit: int | None = None,
                       offset: int | None = None, run_id: int | None = None,
                       source_key: str | None = None, resolved: bool | None = None) -> DataFrame:
    """One page of a stored ledger in id order: its rows with ``position`` and ``total``.

    Positions start at 1 and, like the total, count the errors that match the
    filters. Without ``limit`` the page reaches to the end; past the end it is empty.
    """
    filters = {"run_id": run_id, "source_key": source_key, "resolved": resolved}
    counts = filter_errors(spark.read.parquet(f"{path}/counts"), **filters)
    skip = max(int(offset or 0), 0)
    # One row for each part, so this running total stays small.
    through = F.sum("errors").over(Window.orderBy(PART))
    parts = (counts.groupBy(PART).agg(F.sum("errors").alias("errors"))
             .select(PART, through.alias("through"), (through - F.col("errors")).alias("before"))
             .where(F.col("through") > skip))
    position = F.col("position")
    on_page = position > skip
    if limit is not None:
        end = skip + max(int(limit), 0)
        parts = parts.where(F.col("before") < end)
        on_page = on_page & (position <= end)
    first, last = parts.agg(F.min(PART), F.max(PART)).first()
    held = F.lit(False) if first is None else F.col(PART).between(first, last)
    place = F.row_number().over(Window.partitionBy(PART).orderBy("id"))
    rows = (filter_errors(stored_ledger(spark, path).where(held), **filters)
            .withColumn("place", place)
            .join(F.broadcast(parts.select(PART, "before")), PART)
            .withColumn("position", (F.col("before") + F.col("place")).cast("long"))
            .where(on_page).drop(PART, "place", "before"))
    return with_scalars(rows, counts.agg(F.sum("errors").alias("total")))
