"""Reports over outcomes and the error ledger: hourly shares, daily and weekly trends.

Every report first aggregates to one row per day or hour (partial
aggregation runs on each task before the shuffle), so what follows works
on a few hundred rows whatever the size of the ledger.
Days and hours are taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators._util import js_round1, with_scalars


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp column, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def utc_hour(ts: str) -> F.Column:
    """Two-digit UTC hour of a timestamp column."""
    return F.date_format(F.to_utc_timestamp(F.col(ts), F.current_timezone()), "HH")


def hourly_error_share(errors: DataFrame, day: str | None = None) -> DataFrame:
    """Ledger rows per UTC day and hour with their share, newest first.

    The share is of the whole ledger, or of that day's rows when ``day``
    (``YYYY-MM-DD`` text) is given; a day that is not a real date gives no
    rows. Run, source and resolved flag are ignored.
    """
    e = errors.select(utc_day("created_at").alias("day"), utc_hour("created_at").alias("hour"))
    if day is not None:
        e = e.filter(F.col("day") == F.try_to_date(F.lit(day), "yyyy-MM-dd"))
    counts = e.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("__total"))
    return (with_scalars(counts, total)
            .select("day", "hour", "count",
                    js_round1(F.col("count").cast("double") / F.col("__total").cast("double"))
                    .alias("percentage"))
            .orderBy(F.desc("day"), F.desc("hour")))


def daily_saved_counts(outcomes: DataFrame, prior: DataFrame | None = None,
                       since: str | None = None) -> DataFrame:
    """Saves per UTC day (exact repeats counted once), added to prior totals."""
    saved = outcomes.filter(F.col("saved")).dropDuplicates()
    days = saved.groupBy(utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("saved_count"))
    if prior is not None:
        days = (days.unionByName(prior.select("day", "saved_count"))
                .groupBy("day").agg(F.sum("saved_count").cast("long").alias("saved_count")))
    if since is not None:
        days = days.filter(F.col("day") >= F.try_to_date(F.lit(since), "yyyy-MM-dd"))
    return days.orderBy("day")


def daily_error_counts(errors: DataFrame, since: str | None = None) -> DataFrame:
    """Ledger rows per UTC day, resolved and source-level ones included."""
    days = errors.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("error_count"))
    if since is not None:
        days = days.filter(F.col("day") >= F.try_to_date(F.lit(since), "yyyy-MM-dd"))
    return days.orderBy("day")


def saved_vs_error(saved: DataFrame, errors: DataFrame) -> DataFrame:
    """Daily saved and error counts for every day on either side; the missing side reads 0."""
    s = saved.select(F.col("day").alias("period"), F.col("saved_count").alias("saved"))
    e = errors.select(F.col("day").alias("period"), F.col("error_count").alias("error"))
    return (s.join(e, "period", "full_outer")
            .select("period",
                    F.coalesce(F.col("saved"), F.lit(0)).cast("long").alias("saved"),
                    F.coalesce(F.col("error"), F.lit(0)).cast("long").alias("error"))
            .orderBy("period"))


def weekly_rollup(daily: DataFrame) -> DataFrame:
    """Sums per ISO week (Monday to Sunday), labelled by its Monday, across year ends."""
    return (daily.groupBy(F.trunc("period", "week").alias("period"))
            .agg(F.sum("saved").cast("long").alias("saved"),
                 F.sum("error").cast("long").alias("error"))
            .orderBy("period"))


def recent_buckets(buckets: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` latest existing periods, returned oldest first.

    Gaps are not filled in; a limit of 0 or less gives no rows.
    """
    if limit <= 0:
        return buckets.limit(0)
    latest = buckets.orderBy(F.desc("period")).limit(int(limit))
    return latest.orderBy("period")

