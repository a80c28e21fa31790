"""Partner reports of a billing run.

The partner-month summary is the flagship report. It adds deposits up before they
are split into months (:func:`termbill.operators.periods.month_sums`), so it costs
the same however long they run. Most other reports here are derived from that small
summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions import dates
from termbill.functions.money import round_money, sum_or_zero
from termbill.functions.text import column_names, partner_slug
from termbill.operators import periods
from termbill.operators.ordering import number_rows
from termbill.operators.rates import rated_partners
from termbill.sources.tables import bounded_broadcast

SUMMARY_COLUMNS = [
    "partner",
    "month_label",
    "fd_count",
    "total_amount",
    "total_active_days",
    "total_billing",
]


def partner_month_summary(rated: DataFrame) -> DataFrame:
    """Bill each partner per calendar month, from the valid deposits with their rate.

    Deposits with a null partner are left out; names are exact, and unrated
    partners appear with zero billing. ``fd_count`` counts non-null deposit
    ids; there is one row per deposit, so a plain count equals the distinct
    count. ``total_amount`` repeats each principal in every active month.
    ``total_billing`` is the exact sum of the 4-decimal line fees, rounded half
    to even at 2 decimals.
    """
    sums = periods.month_sums(rated.where(F.col("partner").isNotNull()))
    return sums.select(
        "partner",
        dates.month_label(F.col("month_start")).alias("month_label"),
        "fd_count",
        "total_amount",
        "total_active_days",
        round_money(F.col("exact_billing")).alias("total_billing"),
    )


def partner_month_status_split(detail: DataFrame) -> DataFrame:
    """Each partner-month split by deposit status, as written (a missing status
    is a group of its own): ``fd_count``, ``total_active_days`` and
    ``total_billing``, the exact sum of the line fees rounded half to even at 2
    decimals. Like the summary, lines with a null partner are left out; each
    part is rounded on its own, so parts can differ from the month's rounded
    total by a cent.
    """
    return (
        detail.where(F.col("partner").isNotNull())
        .groupBy("partner", "month_label", "fd_status")
        .agg(
            F.count("transaction_id").cast("bigint").alias("fd_count"),
            F.coalesce(F.sum("active_days"), F.lit(0)).cast("bigint").alias("total_active_days"),
            round_money(sum_or_zero(F.col("billing_amount"), schema.SUM_FEE)).alias("total_billing"),
        )
    )


def round_money_report(detail: DataFrame) -> DataFrame:
    """Each partner-month fee before (``exact_billing``) and after rounding."""
    return (
        detail.where(F.col("partner").isNotNull())
        .groupBy("partner", "month_label")
        .agg(sum_or_zero(F.col("billing_amount"), schema.SUM_FEE).alias("exact_billing"))
        .withColumn("total_billing", round_money(F.col("exact_billing")))
    )


def partner_totals(summary: DataFrame) -> DataFrame:
    """Per partner: ``months_spanned`` (months with a summary row) and the sum of
    its rounded monthly ``total_billing``."""
    return summary.groupBy("partner").agg(
        F.count("month_label").cast("bigint").alias("months_spanned"),
        F.sum("total_billing").cast(schema.SUM_MONEY).alias("total_billing"),
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """The summary numbered by partner, then month (code point order)."""
    return number_rows(summary, F.col("partner").asc(), F.col("month_label").asc())


def sort_partner_totals(totals: DataFrame) -> DataFrame:
    """Partner totals numbered by billing, highest first, then partner."""
    return number_rows(totals, F.col("total_billing").desc(), F.col("partner").asc())


def billable_summary(summary: DataFrame, card: DataFrame) -> DataFrame:
    """Summary rows of partners on the rate card (exact names), unchanged."""
    rated = bounded_broadcast(card.select("partner").distinct(), 100_000)
    return summary.join(rated, "partner", "left_semi")


def _partner_columns(billable: DataFrame) -> list[str]:
    # The pivot needs its column values up front; they are the distinct rated
    # partners with rows, a set bounded by the rate card.
    return [r["partner"] for r in billable.select("partner").distinct().orderBy("partner").collect()]


def pivot_month_partner(billable: DataFrame) -> DataFrame:
    """Month by partner matrix of ``total_billing``, 0 where a partner has none.

    One row per month with a billable row (column ``month``), one column per
    rated partner with rows, named by :func:`column_names`.
    """
    partners = _partner_columns(billable)
    columns = column_names(partners, taken=("month", "month_label", "grand_total"))
    # Safe names go in before the pivot; partners' own may hold any character.
    names = F.create_map(*[F.lit(x) for pair in zip(partners, columns) for x in pair]) if partners else F.create_map()
    named = billable.withColumn("_column", names.cast("map<string,string>")[F.col("partner")])
    wide = named.groupBy("month_label").pivot("_column", columns).agg(F.sum("total_billing"))
    return wide.select(
        F.col("month_label").alias("month"),
        *[
            F.coalesce(F.col(f"`{column}`"), F.lit(0)).cast(schema.SUM_MONEY).alias(column)
            for column in columns
        ],
    )


def combined_summary(billable: DataFrame) -> DataFrame:
    """:func:`pivot_month_partner` with ``grand_total``, the row's sum at 2 decimals."""
    wide = pivot_month_partner(billable)
    zero = F.lit(0).cast(schema.SUM_MONEY)
    parts = F.array(zero, *[F.col(f"`{c}`") for c in wide.columns if c != "month"])
    total = F.aggregate(parts, zero, lambda a, b: (a + b).cast(schema.SUM_MONEY))
    return wide.withColumn("grand_total", round_money(total))


def partner_slice(summary: DataFrame, partner: str) -> DataFrame:
    """One partner's summary rows (exact name) without the partner column."""
    return summary.where(F.col("partner") == F.lit(partner)).drop("partner")


def partner_slugs(card: DataFrame) -> DataFrame:
    """``partner, slug`` for each distinct partner on the card."""
    return card.select("partner").distinct().select("partner", partner_slug(F.col("partner")).alias("slug"))


__all__ = [
    "billable_summary",
    "combined_summary",
    "partner_month_status_split",
    "partner_month_summary",
    "partner_slice",
    "partner_slugs",
    "partner_totals",
    "pivot_month_partner",
    "rated_partners",
    "round_money_report",
    "sort_partner_totals",
    "sort_summary",
]
