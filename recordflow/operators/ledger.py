"""The error ledger: dead-lettering, filters, paging, settling and replay selection.

The ledger holds failure metadata only, never the record payload. A null
``record_offset`` marks a source-level failure. Ids of new ledger rows are a
hash of the whole outcome, so writing the same failure twice yields the same
row and reruns stay idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators._util import row_fingerprint, with_scalars
from recordflow.operators.records import attrs_digest
from recordflow.session import fresh_path
from recordflow.sources.tables import store

PAIR = ["source_key", "record_offset"]

#: Pages that end within so many rows are taken from the top of each partition.
TOP_ROWS = 10_000

LEDGER_COLUMNS = ["run_id", "source_key", "record_offset", "record_identifier",
                  "error_reason", "resolved", "created_at"]


def failure_reason(message: Column, cause: Column) -> Column:
    """``message: cause`` when a cause exists, else the message."""
    return F.when(cause.isNotNull(), F.concat(message, F.lit(": "), cause)).otherwise(message)


def record_identifier(attrs: Column, keys=("legal_name", "name", "id")) -> Column:
    """First non-null raw value among the identifying keys."""
    return F.coalesce(*[F.try_element_at(attrs, F.lit(k)) for k in keys])


def dead_letter(outcomes: DataFrame) -> DataFrame:
    """One unresolved ledger row per distinct failed outcome.

    ``id`` is a 128-bit hash of the outcome's columns as hex digits, so a
    repeated failure maps to the same ledger row and no other does.
    """
    return ledger_rows(outcomes.filter(~F.col("saved")).dropDuplicates())


def ledger_rows(failed: DataFrame) -> DataFrame:
    """Ledger rows of failed outcomes that are already distinct."""
    halves = [F.lpad(F.hex(h), 16, "0") for h in row_fingerprint([F.col(c) for c in failed.columns])]
    return failed.select(
        F.lower(F.concat(*halves)).alias("id"),
        "run_id", "source_key", "record_offset", "record_identifier",
        failure_reason(F.col("message"), F.col("cause")).alias("error_reason"),
        F.lit(False).alias("resolved"),
        F.col("ts").alias("created_at"))


def filter_errors(errors: DataFrame, run_id: int | None = None, source_key: str | None = None,
                  resolved: bool | None = None, id: int | None = None) -> DataFrame:
    """Ledger rows matching every filter that is set (pushed into the scan)."""
    cond = F.lit(True)
    if run_id is not None:
        cond = cond & (F.col("run_id") == F.lit(run_id))
    if source_key is not None:
        cond = cond & (F.col("source_key") == F.lit(source_key))
    if resolved is not None:
        cond = cond & (F.col("resolved") == F.lit(resolved))
    if id is not None:
        cond = cond & (F.col("id") == F.lit(id))
    return errors.filter(cond)


def page_errors(errors: DataFrame, limit: int | None = None, offset: int | None = None,
                **filters) -> DataFrame:
    """One page of the filtered ledger in id order, with the total of all matches.

    For a page that ends within the first :data:`TOP_ROWS` matches Spark keeps that
    many rows per partition at most before it merges them. Later pages, and a
    remainder without limit, are numbered in a distributed sort, so no task grows
    with the offset. Where many deep pages are read, ``ledger_pages`` is cheaper.
    """
    matches = filter_errors(errors, **filters)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    skip = max(int(offset or 0), 0)
    end = None if limit is None else skip + max(int(limit), 0)
    if end is not None and end <= TOP_ROWS:
        numbered = matches.orderBy("id").limit(end).withColumn(
            "position", F.row_number().over(Window.orderBy("id")).cast("long"))
    else:
        numbered = _positions_by(matches, ["id"])
        if end is not None:
            numbered = numbered.filter(F.col("position") <= end)
    numbered = numbered.filter(F.col("position") > skip)
    return with_scalars(numbered, total)


def settle_errors(errors: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update the ledger from later delivery outcomes.

    For each row with an offset, the latest distinct outcome of the same
    record after the error (a saved one wins a tie) decides: saved resolves
    the row and keeps its reason; failed rewrites the reason and keeps the
    resolved flag. No later outcome changes nothing; no row is added.
    """
    o = outcomes.select(  # repeats don't change which outcome is the latest
        *PAIR, F.col("ts").alias("__ts"), F.col("saved").alias("__saved"),
        failure_reason(F.col("message"), F.col("cause")).alias("__reason"))
    keyed = errors.filter(F.col("record_offset").isNotNull()).select("id", *PAIR, "created_at")
    later = (keyed.join(o, PAIR, "inner")
             .filter(F.col("__ts") > F.col("created_at"))
             .groupBy("id")
             .agg(F.max_by(F.struct("__saved", "__reason"),
                           F.struct("__ts", "__saved")).alias("__last")))
    joined = errors.join(later, "id", "left")
    has = F.col("__last").isNotNull()
    saved = F.col("__last.__saved")
    cols = []
    for c in errors.columns:
        if c == "resolved":
            cols.append(F.when(has & saved, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "error_reason":
            cols.append(F.when(has & ~saved, F.col("__last.__reason")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def identifier_drift(errors: DataFrame, records: DataFrame) -> DataFrame:
    """Whether the record now at each error's position is the one that failed.

    ``records`` may hold several fetches of a record; the one that
    ``dedupe_records`` keeps counts. Only its identifier is compared, so each
    record is cut down to that before any is moved.
    """
    e = errors.filter(F.col("record_offset").isNotNull())
    short = records.select(*PAIR, "fetched_at", attrs_digest(F.col("attrs")).alias("__digest"),
                           record_identifier(F.col("attrs")).alias("current_identifier"))
    latest = Window.partitionBy(*PAIR).orderBy(F.desc("fetched_at"), F.desc("__digest"))
    # An inner join: Spark would move a semi-join to before the cut.
    cur = (short.join(e.select(*PAIR).distinct(), PAIR)
           .withColumn("__rank", F.row_number().over(latest)).filter(F.col("__rank") == 1)
           .select(*PAIR, "current_identifier", F.lit(True).alias("__found")))
    joined = e.join(cur, PAIR, "left")
    stored = F.col("record_identifier")
    now = F.col("current_identifier")
    return joined.select(
        "id", "source_key", "record_offset",
        F.coalesce(F.col("__found"), F.lit(False)).alias("found"),
        "record_identifier", "current_identifier",
        (stored.isNotNull() & (now.isNull() | (stored != now))).alias("drift"))


def select_replay_batch(errors: DataFrame, run_id: int | None = None,
                        source_key: str | None = None, cap: int | None = None,
                        block_size: int = 20) -> DataFrame:
    """Oldest unresolved record-level errors, numbered into blocks.

    With ``cap`` only the first ``cap`` rows are taken (Spark keeps a top-k
    per partition). Without it every matching row is numbered with a
    distributed ordering.
    """
    m = filter_errors(errors, run_id=run_id, source_key=source_key, resolved=False) \
        .filter(F.col("record_offset").isNotNull())
    if cap is not None:
        top = m.orderBy("created_at", "id").limit(int(cap))
        numbered = top.withColumn(
            "position", F.row_number().over(Window.orderBy("created_at", "id")).cast("long"))
    else:
        numbered = _positions_by(m, ["created_at", "id"])
    return numbered.select(
        "position", F.ceil(F.col("position") / F.lit(block_size)).cast("long").alias("block"),
        "id", "source_key", "record_offset", "created_at")


def _positions_by(df: DataFrame, order: list[str]) -> DataFrame:
    """1-based position in ``order`` order via range partitioning (no global window).

    The sorted rows are stored before they are counted: range bounds are
    sampled anew, and partitions merged anew, each time a plan runs, so counts
    and rows must come from the same copy.
    """
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("__mono", F.monotonically_increasing_id()))
    # The upper 31 bits of the id are the partition, the lower 33 the place in it.
    local = (store(ordered, fresh_path(df.sparkSession, "ordered"))
             .withColumn("__pid", F.shiftright("__mono", 33)))
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__pid", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__before"))
    # ``before`` has one row per partition, so this broadcast is bounded by the
    # partition count, not by the data.
    place = F.col("__mono").bitwiseAND(F.lit((1 << 33) - 1))
    return (local.join(F.broadcast(before), "__pid")
            .withColumn("position", (F.col("__before") + place + 1).cast("long"))
            .drop("__pid", "__mono", "__before"))


def replay_summary(matched: DataFrame, outcomes: DataFrame, block_size: int = 20) -> DataFrame:
    """One row: matched, attempted, resolved, failed, skipped, block size and blocks.

    ``outcomes`` holds one ``outcome`` label per attempted error.
    """
    total = matched.agg(F.count(F.lit(1)).alias("matched"))
    o = F.col("outcome")
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(o == "resolved").alias("resolved"),
        F.count_if(o == "failed").alias("failed"),
        F.count_if(~o.isin("resolved", "failed")).alias("skipped"))
    return (with_scalars(total, counts)
            .withColumn("block_size", F.lit(block_size).cast("long"))
            .withColumn("blocks", F.ceil(F.col("attempted") / F.lit(block_size)).cast("long")))
