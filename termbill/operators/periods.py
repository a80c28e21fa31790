"""Split billing windows into calendar months and accrue each month's fee.

Each valid deposit is expanded into the months its window touches with a
``Generate`` (``explode`` of a month sequence), which stays in the same stage
as the scan: there is no calendar table and no range join, and the expanded
lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions import dates
from termbill.functions.money import accrual_act365


def billing_dates(valid: DataFrame) -> DataFrame:
    """``transaction_id, start_date, end_date``: window ends as dates."""
    return valid.select(
        "transaction_id",
        dates.to_billing_date(F.col("created_at_ist")).alias("start_date"),
        dates.to_billing_date(F.col("maturity_at_ist")).alias("end_date"),
    )


def with_window_dates(valid: DataFrame) -> DataFrame:
    """``valid`` plus ``start_date`` and ``end_date``."""
    return valid.withColumn(
        "start_date", dates.to_billing_date(F.col("created_at_ist"))
    ).withColumn("end_date", dates.to_billing_date(F.col("maturity_at_ist")))


def explode_months(windows: DataFrame) -> DataFrame:
    """One row per input row and month touched, adding ``month_start``.

    ``windows`` needs ``start_date`` and ``end_date``. A same-day window gives
    one month; every month between the ends appears; an inverted window gives
    none.
    """
    months = dates.months_from_to(dates.month_number(F.col("start_date")), dates.month_number(F.col("end_date")))
    numbered = windows.withColumn("_month", F.explode(months))
    return numbered.withColumn("month_start", dates.first_day_of(F.col("_month"))).drop("_month")


def month_bounds(months: DataFrame) -> DataFrame:
    """``month_start, month_end, next_month_start`` for each distinct month."""
    first = F.col("month_start")
    return (
        months.select("month_start")
        .distinct()
        .select(
            first,
            dates.month_end(first).alias("month_end"),
            dates.next_month_start(first).alias("next_month_start"),
        )
    )


def with_active_days(months: DataFrame) -> DataFrame:
    """Adds ``active_days``: days of the month inside the window, 1 to 31."""
    return months.withColumn(
        "active_days",
        dates.overlap_days(F.col("start_date"), F.col("end_date"), F.col("month_start")),
    )


def with_month_label(months: DataFrame) -> DataFrame:
    """Adds ``year``, ``month`` and the ``YYYY-MM`` ``month_label``."""
    first = F.col("month_start")
    return (
        months.withColumn("year", F.year(first).cast("int"))
        .withColumn("month", F.month(first).cast("int"))
        .withColumn("month_label", dates.month_label(first))
    )


def with_fees(windows: DataFrame) -> DataFrame:
    """Adds ``_fees``, the Actual/365 fees that a deposit's months can have (null for a null
    amount): of 28 to 31 days, then of its first and of its last month."""
    start, end = F.col("start_date"), F.col("end_date")
    ends = [dates.overlap_days(start, end, dates.month_start(d)) for d in (start, end)]
    days = [*[F.lit(d) for d in range(28, 32)], *ends]
    return windows.withColumn("_fees", F.array(*[accrual_act365(F.col("amount"), F.col("billing_rate"), d) for d in days]))


DETAIL_COLUMNS = [
    "partner",
    "year",
    "month",
    "month_label",
    "transaction_id",
    "fd_status",
    "amount",
    "billing_rate",
    "active_days",
    "billing_amount",
]


def month_fees(windows: DataFrame) -> DataFrame:
    """Windows with ``start_date`` and ``end_date`` split into months, each with its number
    (``month_no``), first day, days and fee; all columns stay.

    A deposit has few different fees, however many months it has: they are worked out
    before it is split (see :func:`with_fees`), and so is all else that its months share."""
    start, end, month = F.col("start_date"), F.col("end_date"), F.col("month_no")
    days = [dates.overlap_days(start, end, dates.month_start(d)) for d in (start, end)]
    deposits = with_fees(windows).select(
        "*", dates.month_number(start).alias("_first"), dates.month_number(end).alias("_last"), F.array(*days).alias("_end_days")
    )
    lines = deposits.withColumn("month_no", F.explode(dates.months_from_to(F.col("_first"), F.col("_last"))))
    at_end = F.when(month == F.col("_first"), 0).when(month == F.col("_last"), 1)
    return lines.select(
        *windows.columns,
        "month_no",
        dates.first_day_of(month).alias("month_start"),
        F.coalesce(F.get("_end_days", at_end), dates.length_of(month)).alias("active_days"),
        F.get("_fees", F.coalesce(at_end + 4, dates.length_of(month) - 28)).alias("billing_amount"),
    )


def month_sums(rated: DataFrame, sign: Column | None = None) -> DataFrame:
    """Per ``partner, month_start``, the sums of what :func:`billed_lines` has: ``line_count``,
    ``fd_count`` (lines with an id), ``total_amount``, ``total_active_days`` and
    ``exact_billing``. A null amount or fee adds nothing. Lines count against the sums where
    ``sign`` is negative.

    A partner's deposits with the same first and last month are added up before they are
    split into months, so the work grows with the deposits and not with their months.
    """
    signed = (lambda value: value) if sign is None else (lambda value: F.when(sign < 0, -value).otherwise(value))
    total = lambda value: F.coalesce(F.sum(signed(value)), F.lit(0))
    start, end = F.col("start_date"), F.col("end_date")
    days_in = lambda d: dates.overlap_days(start, end, dates.month_start(d))
    deposits = with_fees(with_window_dates(rated)).where(start <= end)
    alike = deposits.groupBy("partner", dates.month_start(start).alias("start_date"), dates.month_start(end).alias("end_date")).agg(
        total(F.lit(1)).alias("line_count"),
        total(F.col("transaction_id").isNotNull().cast("int")).alias("fd_count"),
        total(F.col("amount").cast(schema.MONEY)).alias("total_amount"),
        F.array(total(days_in(start)), total(days_in(end))).alias("_end_days"),
        F.array(*[total(F.get("_fees", F.lit(k))) for k in range(6)]).alias("_fees"),
    )
    month = F.col("month_start")
    length = F.dayofmonth(dates.month_end(month))
    at_end = F.when(month == start, 0).when(month == end, 1)
    months = explode_months(alike).select(
        "partner", "month_start", "line_count", "fd_count", "total_amount",
        F.coalesce(F.get("_end_days", at_end), length * F.col("line_count")).alias("total_active_days"),
        F.get("_fees", F.coalesce(at_end + 4, length - 28)).alias("exact_billing"),
    )
    kinds = {"line_count": "bigint", "fd_count": "bigint", "total_amount": schema.SUM_MONEY, "total_active_days": "bigint", "exact_billing": schema.SUM_FEE}
    return months.groupBy("partner", "month_start").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in kinds.items()])


def billed_lines(rated: DataFrame) -> DataFrame:
    """Rated deposits split into months, each with its days and fee; all columns stay."""
    month = F.col("month_no")
    return month_fees(with_window_dates(rated)).select(
        "*",
        F.floor(month / 12).cast("int").alias("year"),
        (F.pmod(month, F.lit(12)) + 1).cast("int").alias("month"),
        dates.label_of(month).alias("month_label"),
    )


def billing_detail(rated: DataFrame) -> DataFrame:
    """One billed line per rated deposit and calendar month.

    ``rated`` is the valid deposits with ``billing_rate``. Status never changes
    billing and there is no cutoff date, so withdrawn deposits bill through
    maturity and future months are billed.
    """
    return billed_lines(rated).select(
        F.col("partner"),
        F.col("year"),
        F.col("month"),
        F.col("month_label"),
        F.col("transaction_id"),
        F.col("fd_status"),
        F.col("amount").cast(schema.MONEY),
        F.col("billing_rate").cast(schema.RATE),
        F.col("active_days"),
        F.col("billing_amount"),
    )
