"""Reading the stored tables a job works on.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``. Jobs receive the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


# A scan is spread to at most this many partitions. A scan with more splits
# is left alone, so spreading never shuffles more than this many input splits
# (about 32 GB at Spark's default 128 MB split size).
SPREAD_MAX_PARTITIONS = 256


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one small file (or one row group) is read by a single
    task, so per-row work after it would run on one core. Such a scan is
    repartitioned round-robin to ``min_partitions`` (default: the session's
    default parallelism, capped at ``SPREAD_MAX_PARTITIONS``). A scan that
    already has that many partitions, as any large table does, is returned
    unchanged, so no shuffle of a large table is ever added.
    """
    target = min(min_partitions or df.sparkSession.sparkContext.defaultParallelism,
                 SPREAD_MAX_PARTITIONS)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
          **options: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` (overwriting it) and read it back.

    The rows are read back with the schema they were written with, so an
    empty result, which a partitioned write leaves without any data file,
    still reads as an empty table. Partition columns come last, as Spark
    reads them.
    """
    writer = df.write.mode("overwrite")
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    fields = ([f for f in df.schema.fields if f.name not in partition_by]
              + [df.schema[c] for c in partition_by])
    return df.sparkSession.read.schema(StructType(fields)).parquet(path)
