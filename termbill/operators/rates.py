"""Partner rate lookups: flat rates, tenure tiers and the resolved billing rate.

The rate card has one row per ``(partner, tenure_months)``; a null tenure is a
flat rate for any tenure. Names match exactly (case and white space count).
A deposit's billing rate is the partner's flat rate if it has one, else the
rate of the nearest tenure tier, else 0, and it holds for the deposit's
whole life.

The card is folded to one row per partner (flat rate plus a sorted array of
tiers) and broadcast once its size has been checked, so rating is a map-side
lookup with no shuffle of deposits. Rating runs per deposit, before the
deposits are split into months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions.tenure import tenure_round
from termbill.sources.tables import bounded_broadcast

# The folded card is broadcast when it has at most this many partners.
MAX_BROADCAST_PARTNERS = 100_000


def card_by_partner(card: DataFrame) -> DataFrame:
    """One row per card partner: ``flat_rate`` (or null) and ``tiers``, an
    array of ``(tenure_months, annual_rate)`` sorted by tenure (null when the
    partner has no tiers)."""
    tier = F.struct(F.col("tenure_months"), F.col("annual_rate"))
    tiers = F.array_sort(
        F.collect_list(F.when(F.col("tenure_months").isNotNull(), tier))
    )
    return card.groupBy("partner").agg(
        F.max(F.when(F.col("tenure_months").isNull(), F.col("annual_rate"))).alias("flat_rate"),
        F.when(F.size(tiers) > 0, tiers).alias("tiers"),
    )


def nearest_tier(tiers: Column, months: Column) -> Column:
    """The tier nearest to ``months`` as ``struct(distance, tier_months, tier_rate)``.

    For ``months`` > 0 the tier minimising ``|tier - months|`` wins and a tie
    goes to the shorter tier; past the longest tier the longest wins. For
    ``months`` <= 0 the shortest tier wins.
    """
    ranked = F.transform(
        tiers,
        lambda t: F.struct(
            F.when(months > 0, F.abs(t["tenure_months"] - months)).otherwise(F.lit(0)).alias("distance"),
            t["tenure_months"].alias("tier_months"),
            t["annual_rate"].alias("tier_rate"),
        ),
    )
    return F.array_min(ranked)


def _with_card(deposits: DataFrame, card: DataFrame) -> DataFrame:
    folded = bounded_broadcast(card_by_partner(card), MAX_BROADCAST_PARTNERS)
    return deposits.join(folded, "partner", "left")


def with_billing_rate(deposits: DataFrame, card: DataFrame) -> DataFrame:
    """``deposits`` with ``billing_rate``: flat, else nearest tier, else 0.

    A left join, so no deposit is dropped; a null, unknown or differently
    written partner gets 0.
    """
    rated = _with_card(deposits, card)
    months = tenure_round(F.col("investment_period"))
    rate = F.coalesce(
        F.col("flat_rate"), nearest_tier(F.col("tiers"), months)["tier_rate"], F.lit(0)
    ).cast(schema.RATE)
    return rated.withColumn("billing_rate", rate).drop("flat_rate", "tiers")


def rate_flat(deposits: DataFrame, card: DataFrame) -> DataFrame:
    """``transaction_id, partner, flat_rate``: the partner's flat rate or null."""
    return _with_card(deposits, card).select(
        "transaction_id", "partner", F.col("flat_rate").cast(schema.RATE).alias("flat_rate")
    )


def rate_exact_tenure(deposits: DataFrame, card: DataFrame) -> DataFrame:
    """``transaction_id, partner, tenure_months, tier_rate``: the tier at exactly
    the rounded tenure, or null. Flat rows never match."""
    tiers = bounded_broadcast(
        card.where(F.col("tenure_months").isNotNull()).select(
            "partner", "tenure_months", F.col("annual_rate").alias("tier_rate")
        ),
        MAX_BROADCAST_PARTNERS,
    )
    keyed = deposits.select(
        "transaction_id", "partner", tenure_round(F.col("investment_period")).alias("tenure_months")
    )
    return keyed.join(tiers, ["partner", "tenure_months"], "left").select(
        "transaction_id", "partner", "tenure_months", F.col("tier_rate").cast(schema.RATE)
    )


def rate_nearest_tenure(deposits: DataFrame, card: DataFrame) -> DataFrame:
    """``transaction_id, partner, tier_months, tier_rate`` for deposits of
    partners with tiers; others are absent."""
    folded = bounded_broadcast(
        card_by_partner(card).where(F.col("tiers").isNotNull()), MAX_BROADCAST_PARTNERS
    )
    best = nearest_tier(F.col("tiers"), tenure_round(F.col("investment_period")))
    return deposits.join(folded, "partner", "inner").select(
        "transaction_id",
        "partner",
        best["tier_months"].cast("int").alias("tier_months"),
        best["tier_rate"].cast(schema.RATE).alias("tier_rate"),
    )


def rate_resolve(deposits: DataFrame, card: DataFrame) -> DataFrame:
    """``transaction_id, partner, billing_rate`` for every deposit."""
    return with_billing_rate(deposits, card).select("transaction_id", "partner", "billing_rate")


def tenure_months(deposits: DataFrame) -> DataFrame:
    """``transaction_id, investment_period, tenure_months`` (rounded, ties to even)."""
    return deposits.select(
        "transaction_id",
        "investment_period",
        tenure_round(F.col("investment_period")).alias("tenure_months"),
    )


def rated_partners(card: DataFrame) -> DataFrame:
    """``partner, has_flat, tier_count``: each distinct partner on the card."""
    return card.groupBy("partner").agg(
        F.bool_or(F.col("tenure_months").isNull()).alias("has_flat"),
        F.count("tenure_months").cast("bigint").alias("tier_count"),
    )


def rate_reference(card: DataFrame) -> DataFrame:
    """The card as a listing: ``partner, tenure, rate_pct, source``.

    ``tenure`` is ``All`` for a flat rate, else e.g. ``12 months``; the rate is
    shown in percent, exactly (0.003983 -> 0.3983).
    """
    tenure = F.when(F.col("tenure_months").isNull(), F.lit("All")).otherwise(
        F.concat(F.col("tenure_months").cast("string"), F.lit(" months"))
    )
    return card.select(
        "partner",
        tenure.alias("tenure"),
        (F.col("annual_rate") * F.lit(100)).cast("decimal(9,4)").alias("rate_pct"),
        "source",
    )
