"""Checks of what the billing rules cost: ignored corrections, misspelt partners and
maturities that disagree with the tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions.money import round_money, sum_or_zero
from termbill.functions.tables import rows_of
from termbill.functions.tenure import tenure_round
from termbill.functions.text import plain_name
from termbill.operators import periods, rates
from termbill.sources.tables import bounded_broadcast


def correction_impact(first: DataFrame, last: DataFrame) -> DataFrame:
    """Partner-month summaries from deposits' first and last rows, side by side.

    A partner-month that only one of them has counts as 0 in the other.
    """

    def named(summary: DataFrame, side: str) -> DataFrame:
        return summary.select(
            "partner", "month_label", F.col("fd_count").alias(f"{side}_fd_count"), F.col("total_billing").alias(f"{side}_billing")
        )

    both = named(first, "first").join(named(last, "last"), ["partner", "month_label"], "full")
    values = ["first_fd_count", "last_fd_count", "first_billing", "last_billing"]
    filled = both.select(
        "partner", "month_label", *[F.coalesce(c, F.lit(0)).cast(both.schema[c].dataType).alias(c) for c in values]
    )
    change = F.col("last_billing") - F.col("first_billing")
    return filled.withColumn("billing_change", change.cast(schema.SUM_MONEY))


def with_card_partner(deposits: DataFrame, card: DataFrame) -> DataFrame:
    """Deposits whose partner is not on the card but differs from a card name only
    in case or white space, with that name as ``card_partner`` (of several, the
    first in code point order)."""
    names = card.groupBy(plain_name(F.col("partner")).alias("_plain")).agg(
        F.min("partner").alias("card_partner"), F.collect_set("partner").alias("_names")
    )
    alike = bounded_broadcast(names, rates.MAX_BROADCAST_PARTNERS)
    found = deposits.join(alike, plain_name(deposits["partner"]) == F.col("_plain"))
    return found.where(~F.array_contains("_names", F.col("partner"))).drop("_plain", "_names")


def misnamed_partner_fees(valid: DataFrame, card: DataFrame) -> DataFrame:
    """Monthly fees that misspelt partners would owe under their card name.

    Such deposits are billed 0, since billing matches names exactly. One row per
    partner as written and month; a fee is missing for a null amount and counts 0.
    """
    renamed = with_card_partner(valid, card).withColumnsRenamed({"partner": "written", "card_partner": "partner"})
    lines = periods.billed_lines(rates.with_billing_rate(renamed, card))
    return (
        lines.groupBy("written", "month_label", "partner")
        .agg(
            F.count("transaction_id").alias("fd_count"),
            round_money(sum_or_zero(F.col("billing_amount"), schema.SUM_FEE)).alias("missed_billing"),
        )
        .select(F.col("written").alias("partner"), "month_label", F.col("partner").alias("card_partner"), "fd_count", "missed_billing")
    )


def maturity_tenure_audit(rated: DataFrame, days: int = 31) -> DataFrame:
    """Deposits whose billed period is more than ``days`` longer or shorter than their
    tenure, with their fees as billed and for the tenure.

    Deposits without an id or a tenure, and those whose tenure would end after the year
    9999, are left out. Only the deposits found are split into months.
    """
    months = tenure_round(F.col("investment_period"))
    dated = periods.with_window_dates(rated.where("transaction_id is not null")).withColumn("tenure_months", months)
    # Whole months since the year 0, to stay clear of dates that don't exist.
    last = F.year("start_date").cast("long") * 12 + F.month("start_date") - 1 + F.col("tenure_months")
    dated = dated.where((F.col("tenure_months") > 0) & (last < 120_000))
    expected = F.when(last < 120_000, F.add_months("start_date", F.when(last < 120_000, F.col("tenure_months"))))
    found = dated.withColumn("expected_end_date", expected).withColumn("days_off", F.datediff("end_date", "expected_end_date")).where(F.abs("days_off") > days)
    columns = ["transaction_id", "partner", "tenure_months", "end_date", "expected_end_date", "days_off", "used_fallback"]
    windows = rows_of(["until", "billed"], [F.col("end_date"), F.lit(True)], [F.col("expected_end_date"), F.lit(False)])
    both = found.select("amount", "billing_rate", "start_date", F.struct(*columns).alias("deposit"), F.inline(windows)).withColumnRenamed("until", "end_date")
    lines = periods.month_fees(both)
    fee = lambda billed: sum_or_zero(F.when(F.col("billed") == billed, F.col("billing_amount")), schema.SUM_FEE)
    sums = lines.groupBy("deposit.transaction_id").agg(
        F.first("deposit").alias("deposit"), fee(True).alias("total_billing"), fee(False).alias("expected_billing")
    )
    excess = (F.col("total_billing") - F.col("expected_billing")).cast(schema.SUM_FEE)
    return sums.select("deposit.*", "total_billing", "expected_billing", excess.alias("billing_excess"))
