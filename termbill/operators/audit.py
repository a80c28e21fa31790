"""Audit views of a billing run: load counts, distributions, per-deposit sheets.

The per-deposit views compute the days and fees of a deposit's own active months
once and read them from arrays, with no shuffle and no aggregation; they equal
the lines of :func:`termbill.operators.periods.billing_detail`. Their columns are
the same for all data: however late a maturity, it only adds entries or rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions import dates
from termbill.functions.money import sum_or_zero
from termbill.operators import periods
from termbill.operators.cleaning import billed_month_count, window_usable
from termbill.operators.ordering import number_rows

ID = "transaction_id"


def load_audit(raw: DataFrame, repaired: DataFrame) -> DataFrame:
    """One row counting what the run read, removed, repaired, kept and produced.

    ``raw_rows`` input rows; ``unique_deposits`` deduplicated deposits (null ids
    count as one); ``duplicate_rows`` the rows removed; ``fallback_rows`` kept
    rows whose maturity was replaced, including those dropped afterwards;
    ``valid_deposits``; ``dropped_deposits``; ``line_items`` the billed lines,
    counted as months per valid window without expanding them.
    """
    zero = F.lit(0).cast("bigint")
    read = raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_rows", zero.alias("unique_deposits"), zero.alias("fallback_rows"),
        zero.alias("valid_deposits"), zero.alias("line_items"),
    )
    kept = repaired.agg(
        zero.alias("raw_rows"),
        F.count(F.lit(1)).alias("unique_deposits"),
        F.count_if(F.col("used_fallback")).alias("fallback_rows"),
        F.count_if(window_usable()).alias("valid_deposits"),
        F.sum(billed_month_count()).alias("line_items"),
    )
    both = read.unionByName(kept).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in read.columns]
    )
    return both.select(
        "raw_rows",
        "unique_deposits",
        (F.col("raw_rows") - F.col("unique_deposits")).alias("duplicate_rows"),
        "fallback_rows",
        "valid_deposits",
        (F.col("unique_deposits") - F.col("valid_deposits")).alias("dropped_deposits"),
        "line_items",
    )


def value_counts(valid: DataFrame, column: str) -> DataFrame:
    """Valid deposits per non-null value of ``column``, most frequent first."""
    return (
        valid.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("deposit_count"))
        .orderBy(F.col("deposit_count").desc(), F.col(column).asc())
    )


def status_counts(valid: DataFrame) -> DataFrame:
    """``fd_status, deposit_count``; values are exact ('withdraw' != 'WITHDRAW')."""
    return value_counts(valid, "fd_status")


def partner_counts(valid: DataFrame) -> DataFrame:
    """``partner, deposit_count`` for every non-null partner, rated or not."""
    return value_counts(valid, "partner")


def deposit_totals(detail: DataFrame) -> DataFrame:
    """Lifetime ``total_active_days`` and ``total_billing`` (4 decimals) per
    non-null deposit id of the billed lines.

    The lines inherit the hash partitioning on the id from deduplication, so
    this aggregation reuses it instead of shuffling the lines again.
    """
    return (
        detail.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            F.sum("active_days").cast("bigint").alias("total_active_days"),
            sum_or_zero(F.col("billing_amount"), schema.SUM_FEE).alias("total_billing"),
        )
    )


def deposit_attributes(rated: DataFrame) -> DataFrame:
    """Each valid deposit's audit attributes with rate, fallback flag and
    ``days_diff`` (whole 24-hour periods from creation to repaired maturity)."""
    return rated.select(
        ID,
        "partner",
        "fd_status",
        "amount",
        "billing_rate",
        "investment_period",
        "interest_rate",
        "created_at_ist",
        "maturity_at_ist",
        "updated_at_ist",
        "used_fallback",
        dates.elapsed_days(F.col("created_at_ist"), F.col("maturity_at_ist")).alias("days_diff"),
    )


def elapsed_days(valid: DataFrame) -> DataFrame:
    """``transaction_id, days_diff`` for each valid deposit."""
    return valid.select(
        ID, dates.elapsed_days(F.col("created_at_ist"), F.col("maturity_at_ist")).alias("days_diff")
    )


def billed_months(detail: DataFrame) -> DataFrame:
    """Distinct ``month_label`` values of the billed lines."""
    return detail.select("month_label").distinct()


def month_axis(detail: DataFrame) -> DataFrame:
    """Distinct billed months numbered 1 to n in ascending order (gaps stay)."""
    return number_rows(billed_months(detail), F.col("month_label").asc())


def _month_index(label: str) -> int:
    """Months since year 0 of a ``YYYY-MM`` label."""
    year, month = label.split("-")
    return int(year) * 12 + int(month) - 1


def _suffix(label: str) -> str:
    return label.replace("-", "_")


def _with_month_cells(rated: DataFrame) -> DataFrame:
    """Adds each deposit's active months once, as arrays aligned on its first month.

    ``_m0`` is the month index of the window start; ``_days`` and ``_fees`` hold
    the active days and the 4-decimal fee (0 for a null principal) of every
    month the window touches, in order. The cell of month ``k`` is then the array
    element at ``k - _m0``, or 0 outside the window.
    """
    start, end = F.col("start_date"), F.col("end_date")
    w = periods.with_fees(periods.with_window_dates(rated)).withColumn("_lengths", dates.month_lengths(start, end))
    zero_fee = F.lit(0).cast(schema.LINE_FEE)
    w = w.withColumn("_fees", F.array(*[F.coalesce(F.get("_fees", F.lit(k)), zero_fee) for k in range(6)]))
    whole = F.slice("_lengths", 2, F.greatest(F.size("_lengths") - 2, F.lit(0)))

    def cells(first: Column, between: Column, last: Column) -> Column:
        return F.when(F.size("_lengths") == 1, F.array(first)).otherwise(F.concat(F.array(first), between, F.array(last)))

    days = [dates.overlap_days(start, end, dates.month_start(d)) for d in (start, end)]
    fees = cells(F.get("_fees", F.lit(4)), F.transform(whole, lambda d: F.get("_fees", d - 28)), F.get("_fees", F.lit(5)))
    return w.select("*", dates.month_number(start).alias("_m0"), cells(days[0], whole, days[1]).alias("_days"), fees.alias("_month_fees")).drop("_fees", "_lengths").withColumnRenamed("_month_fees", "_fees")


_FEE_ZERO = f"CAST(0 AS {schema.LINE_FEE.simpleString().upper()})"


def _cell(array: str, label: str, zero: str) -> str:
    return f"coalesce(get({array}, {_month_index(label)} - _m0), {zero})"


def _calendar_years(rated: DataFrame, array: str, zero: str, prefix: str) -> DataFrame:
    """One row per non-null deposit id and calendar year of its window, with a
    column for each month of the year, 0 where the deposit is not active."""
    years = F.sequence(F.year("start_date"), F.year("end_date"))
    w = _with_month_cells(rated.where(F.col(ID).isNotNull())).select(ID, "_m0", array, F.explode(years).alias("year"))
    cells = [f"coalesce(get({array}, year * 12 + {m} - _m0), {zero}) AS {prefix}_{m + 1:02d}" for m in range(12)]
    return w.selectExpr(ID, "year", *cells)


def pivot_days(rated: DataFrame) -> DataFrame:
    """Active days per deposit and calendar year: ``days_01`` to ``days_12``."""
    return _calendar_years(rated, "_days", "0", "days")


def pivot_billing(rated: DataFrame) -> DataFrame:
    """Fees per deposit and calendar year: ``billing_01`` to ``billing_12``. A null
    principal bills 0 here, as the lines' fees sum to 0."""
    return _calendar_years(rated, "_fees", _FEE_ZERO, "billing")


def _lifetime_billing() -> Column:
    return F.aggregate(
        F.col("_fees"), F.lit(0).cast(schema.SUM_FEE), lambda acc, x: (acc + x).cast(schema.SUM_FEE)
    )


SHEET_ATTRIBUTES = [
    ID,
    "partner",
    "fd_status",
    "amount",
    "billing_rate",
    "investment_period",
    "interest_rate",
    "created_at_ist",
    "maturity_at_ist",
    "updated_at_ist",
    "used_fallback",
    "days_diff",
]


def _sheet(rated: DataFrame) -> DataFrame:
    """Attributes and lifetime totals, with the month arrays still beside them.

    The deposit with a null id keeps its attributes but has null totals and
    months, as it cannot be matched to per-id figures."""
    has_id = F.col(ID).isNotNull()
    total_days = (F.datediff(F.col("end_date"), F.col("start_date")) + F.lit(1)).cast("bigint")
    return _with_month_cells(rated).select(
        *[c for c in SHEET_ATTRIBUTES if c != "days_diff"],
        dates.elapsed_days(F.col("created_at_ist"), F.col("maturity_at_ist")).alias("days_diff"),
        F.when(has_id, total_days).alias("total_active_days"),
        F.when(has_id, _lifetime_billing()).alias("total_billing"),
        "_m0",
        F.when(has_id, dates.month_labels(F.col("start_date"), F.col("end_date"))).alias("_months"),
        F.when(has_id, F.col("_days")).alias("_days"),
        F.when(has_id, F.col("_fees")).alias("_fees"),
        F.when(has_id, F.lit(0)).alias("_zero_days"),
        F.when(has_id, F.lit(0).cast(schema.LINE_FEE)).alias("_zero_fee"),
    )


def working_sheet(rated: DataFrame) -> DataFrame:
    """Per-deposit audit sheet: attributes, lifetime totals, then ``months``, an
    array of ``month_label, active_days, billing_amount`` for its billed months."""
    sheet = _sheet(rated).select(
        *SHEET_ATTRIBUTES, "total_active_days", "total_billing",
        F.col("_months").alias("month_label"), F.col("_days").alias("active_days"), F.col("_fees").alias("billing_amount"),
    )
    months = F.arrays_zip("month_label", "active_days", "billing_amount").alias("months")
    return sheet.select(*SHEET_ATTRIBUTES, "total_active_days", "total_billing", months)


def month_range(first: str, last: str) -> list[str]:
    """The ``YYYY-MM`` labels from ``first`` to ``last``, both included."""
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(_month_index(first), _month_index(last) + 1)]


def working_sheet_window(rated: DataFrame, months: list[str]) -> DataFrame:
    """The audit sheet with a ``days_`` and a ``billing_`` column for each of the
    given months, 0 where a deposit has no line; the totals stay those of its
    whole life."""
    cells = []
    for m in months:
        cells.append(f"{_cell('_days', m, '_zero_days')} AS days_{_suffix(m)}")
        cells.append(f"{_cell('_fees', m, '_zero_fee')} AS billing_{_suffix(m)}")
    return _sheet(rated).selectExpr(*SHEET_ATTRIBUTES, "total_active_days", "total_billing", *cells)
