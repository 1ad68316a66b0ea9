"""Small helpers shared by the operators."""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the bytes of a side that may be broadcast. Dimension tables
# (mapping rules, sources, checkpoints) sit far below it; anything larger is
# left to a shuffle join chosen by Catalyst and AQE.
BROADCAST_MAX_BYTES = 64 << 20


_CHECKED: "weakref.WeakSet[DataFrame]" = weakref.WeakSet()


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` takes at most ``max_bytes``.

    The size is that of the rows as JSON text plus 32 bytes each, which is
    close to what they take in memory. A larger side is returned unhinted, so
    the join falls back to a sort-merge or shuffled hash join, whose hot keys
    adaptive execution splits. A DataFrame this function already returned is
    passed through without a second check.
    """
    if df in _CHECKED:
        return df
    row = F.length(F.to_json(F.struct(*df.columns))) + 32
    size = df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]
    out = F.broadcast(df) if size <= max_bytes else df
    _CHECKED.add(out)
    return out


def row_fingerprint(columns: list[Column]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row; which columns are null counts too.

    Spark's hash passes over nulls, so a value would hash alike in whichever
    of two columns it stands.
    """
    nulls = [c.isNull() for c in columns]
    return F.xxhash64(*columns, *nulls), F.xxhash64(F.lit("second"), *nulls, *columns)


def sorted_entries(attrs: Column) -> Column:
    """The map's entries sorted by key: a comparable stand-in for the map.

    ``sort_array`` gives the order of ``array_sort``, which would compare entries in
    an interpreted function.
    """
    return F.sort_array(F.map_entries(attrs))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (map columns included)."""
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    if not maps:
        return df.dropDuplicates()
    tmp = df
    for m in maps:
        tmp = tmp.withColumn(f"__cmp_{m}", sorted_entries(F.col(m)))
    keys = [c for c in tmp.columns if c not in maps]
    return tmp.dropDuplicates(keys).drop(*[f"__cmp_{m}" for m in maps])


def js_round1(share: Column) -> Column:
    """One-decimal percentage rounded the way the dashboard does it.

    ``floor(share * 100 * 10 + 0.5) / 10`` in double arithmetic, in that order:
    23 of 80 gives 28.7, not 28.8.
    """
    return F.floor(share * F.lit(100.0) * F.lit(10.0) + F.lit(0.5)).cast("double") / F.lit(10.0)


def running_total(df: DataFrame, key: str, order: str, value: str, out: str,
                  block: int = 4096, last: str | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``key`` in ``order`` order.

    ``order`` must be a non-negative integer column, unique per key. The sum
    is built in two levels so that no task holds a whole key: rows are cut
    into blocks of ``block`` consecutive ``order`` values, block totals get
    an exclusive prefix sum (one small row per block), and each row adds the
    running sum inside its own block. With ``last``, a boolean column of that
    name marks each key's row with the highest ``order``; it comes from the
    same block table, so no per-key aggregate is joined back.
    """
    from pyspark.sql import Window

    b = F.floor(F.col(order) / F.lit(block)).cast("long")
    staged = df.withColumn("__block", b)
    totals = staged.groupBy(key, "__block").agg(F.sum(value).alias("__block_sum"),
                                                F.max(order).alias("__block_max"))
    wb = (Window.partitionBy(key).orderBy("__block")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prefix = (totals
              .withColumn("__before", F.sum("__block_sum").over(wb) - F.col("__block_sum"))
              .withColumn("__key_max", F.max("__block_max").over(Window.partitionBy(key)))
              .drop("__block_sum", "__block_max"))
    wi = (Window.partitionBy(key, "__block").orderBy(order)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = staged.withColumn("__inner", F.sum(value).over(wi))
    joined = (inner.join(prefix, [key, "__block"], "inner")
              .withColumn(out, F.col("__before") + F.col("__inner")))
    if last is not None:
        joined = joined.withColumn(last, F.col(order) == F.col("__key_max"))
    return joined.drop("__block", "__before", "__inner", "__key_max")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The aggregate runs once as a scalar subquery and reaches the rows as a
    value, so nothing is joined or shuffled. An aggregate with no row (an
    empty ``max_by``, say) gives nulls.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*names).alias("__scalars")).scalar()
    return (df.withColumn("__scalars", packed)
            .select(*df.columns, *[F.col("__scalars")[c].alias(c) for c in names]))
