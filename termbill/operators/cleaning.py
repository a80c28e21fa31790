"""Deduplicate deposit records and repair or drop unusable billing windows.

Order of steps matters and follows the billing rules:

1. fill a missing tenure with 0 months on every row;
2. keep the first row of each deposit id in file order, before any value is
   checked, so an unusable first row hides a good later one;
3. flag a maturity that is missing or earlier than creation, and replace it
   by the last update time;
4. keep deposits whose window is still usable; the others are dropped with a
   reason.

Ids compare exactly, and all null ids form one deposit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termbill.functions.dates import months_touched
from termbill.functions.tenure import fill_tenure

ID = "transaction_id"


def fill_missing_tenure(raw: DataFrame) -> DataFrame:
    """Every row with ``investment_period`` 0.0 where it was null or NaN."""
    return raw.withColumn("investment_period", fill_tenure(F.col("investment_period")))


def keep_first(raw: DataFrame, order: Sequence[str] = ("record_seq",)) -> DataFrame:
    """The first row of each deposit id by ``order`` (file order), columns unchanged.

    Planned as ``row_number() = 1`` over the id, which Spark turns into a
    group limit applied on both sides of the shuffle: each map task forwards
    at most one row per id, so a hot id (or the null id) never lands whole on
    one reducer.
    """
    return _one_per_id(raw, [F.col(c).asc_nulls_last() for c in order])


def keep_last(raw: DataFrame, order: Sequence[str] = ("record_seq",)) -> DataFrame:
    """The last row of each deposit id, planned like :func:`keep_first`."""
    return _one_per_id(raw, [F.col(c).desc_nulls_first() for c in order])


def _one_per_id(raw: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(ID).orderBy(*order)
    return raw.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def bad_maturity(created: Column, maturity: Column) -> Column:
    """True when the maturity is missing, or earlier than creation to the
    microsecond; a missing creation with a present maturity is not flagged."""
    return maturity.isNull() | F.coalesce(maturity < created, F.lit(False))


def flag_bad_maturity(kept: DataFrame) -> DataFrame:
    """Kept rows with a never-null ``bad_maturity`` flag."""
    return kept.withColumn(
        "bad_maturity", bad_maturity(F.col("created_at_ist"), F.col("maturity_at_ist"))
    )


def repair_maturity(flagged: DataFrame) -> DataFrame:
    """Flagged maturities replaced by ``updated_at_ist`` (which may itself be
    null or early); ``used_fallback`` records the flag."""
    return flagged.withColumn(
        "maturity_at_ist",
        F.when(F.col("bad_maturity"), F.col("updated_at_ist")).otherwise(F.col("maturity_at_ist")),
    ).withColumnRenamed("bad_maturity", "used_fallback")


def window_usable() -> Column:
    """A repaired window with both ends present and not inverted."""
    created, maturity = F.col("created_at_ist"), F.col("maturity_at_ist")
    return created.isNotNull() & maturity.isNotNull() & (maturity >= created)


def drop_reason() -> Column:
    """Why a repaired deposit cannot be billed, or null when it can."""
    created, maturity = F.col("created_at_ist"), F.col("maturity_at_ist")
    return (
        F.when(created.isNull(), F.lit("no_start"))
        .when(maturity.isNull(), F.lit("no_end"))
        .when(maturity < created, F.lit("inverted"))
    )


def repaired_deposits(
    raw: DataFrame, order: Sequence[str] = ("record_seq",), keep: Callable[..., DataFrame] = keep_first
) -> DataFrame:
    """One row per deposit id: tenure filled, first row kept (or the one that
    ``keep`` picks), maturity repaired."""
    return repair_maturity(flag_bad_maturity(keep(fill_missing_tenure(raw), order)))


VALID_COLUMNS = [
    ID,
    "partner",
    "fd_status",
    "interest_rate",
    "investment_period",
    "created_at_ist",
    "maturity_at_ist",
    "updated_at_ist",
    "amount",
    "used_fallback",
]


def valid_windows(repaired: DataFrame) -> DataFrame:
    """Deposits whose repaired window is usable. Status, partner and amount are
    not checked: zero, negative or null amounts and unknown partners stay."""
    return repaired.where(window_usable()).select(*VALID_COLUMNS)


def dropped_deposits(repaired: DataFrame) -> DataFrame:
    """Deposits left out of billing: ``transaction_id, used_fallback, reason``."""
    return repaired.where(~window_usable()).select(ID, "used_fallback", drop_reason().alias("reason"))


def mark_fallback(valid: DataFrame) -> DataFrame:
    """Whether each valid deposit's maturity was replaced by its update time."""
    return valid.select(ID, "used_fallback")


# Copies of one line are fanned back out in chunks of this many rows, so a
# line re-sent millions of times is emitted by many tasks, not one.
_FANOUT_CHUNK = 100_000


def _repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times (``count`` >= 0)."""
    chunked = df.where(F.col(count) > 0).withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0), ((F.col(count) - 1) / F.lit(_FANOUT_CHUNK)).cast("long"))),
    )
    sized = chunked.withColumn(
        "_n", F.least(F.lit(_FANOUT_CHUNK), F.col(count) - F.col("_chunk") * _FANOUT_CHUNK)
    )
    spread = sized.repartition(ID, "record_seq", "_chunk")
    return spread.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop(
        "_chunk", "_n", "_k", count
    )


def dedup_discards(raw: DataFrame) -> DataFrame:
    """Rows that deduplication removes, with the row kept in their place.

    Output: ``record_seq, transaction_id, kept_record_seq, exact_copy``, one row
    per removed row. Rows of one position are copies of each other, so positions
    are all that is read and compared: the kept one is the smallest of an id.
    Rows are first counted by position, joined to the kept one (a null-safe
    equi-join, so adaptive execution can split a hot id) and fanned back out.
    """
    rows = raw.select(ID, "record_seq")
    kept = rows.groupBy(F.col(ID).alias("_kept_id")).agg(F.min("record_seq").alias("kept_record_seq"))
    counted = rows.groupBy(ID, "record_seq").agg(F.count(F.lit(1)).alias("_n"))
    copy = F.col("record_seq") == F.col("kept_record_seq")
    removed = counted.join(kept, counted[ID].eqNullSafe(kept["_kept_id"])).select(
        "record_seq", ID, "kept_record_seq", copy.alias("exact_copy"), (F.col("_n") - copy.cast("int")).alias("_removed")
    )
    return _repeat_rows(removed, "_removed")


def billed_month_count() -> Column:
    """Calendar months a usable window touches (both ends included)."""
    start = F.col("created_at_ist").cast("date")
    end = F.col("maturity_at_ist").cast("date")
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start)) + 1
    return F.when(window_usable(), months).otherwise(F.lit(0)).cast("bigint")


__all__ = [
    "billed_month_count",
    "dedup_discards",
    "drop_reason",
    "dropped_deposits",
    "fill_missing_tenure",
    "flag_bad_maturity",
    "keep_first",
    "keep_last",
    "mark_fallback",
    "months_touched",
    "repair_maturity",
    "repaired_deposits",
    "valid_windows",
    "window_usable",
]
