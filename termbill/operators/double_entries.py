"""Deposits that look entered twice under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.operators import audit, cleaning, periods, rates
from termbill.sources.sinks import checkpointed

#: How far apart, in hours and in percent of the earlier amount, two entries may be.
HOURS = 24
PERCENT = 1
#: How many times as wide the cells are in which entries meet. An earlier entry is copied to
#: each cell that a later one may be in: fewer if they are wider, but with more to compare.
CELL = 2


def _amount_band(amount: Column, percent: float) -> Column:
    """The number of an amount's band; a band is wide enough to hold amounts ``CELL`` times
    as far apart as ``percent`` below and above one. Bands rise with the amount, 0 has its own."""
    width = F.log(F.lit((1 + percent / 100) / (1 - percent / 100) + 1e-6)) * CELL
    size = F.floor(F.log(F.abs(amount)) / width) + F.lit(1_000_000)
    return F.when(amount == 0, 0).when(amount > 0, size).otherwise(-size).cast("long")


def double_entries(repaired: DataFrame, card: DataFrame, hours: int = HOURS, percent: int = PERCENT) -> DataFrame:
    """Each deposit with an earlier one of the same customer and partner, created at
    most ``hours`` before and of nearly the same amount; of several, the last one.

    Deposits meet by customer, partner, period of time and band of amounts, so a
    customer with very many deposits is spread over as many groups, and only deposits
    close in time and amount are compared. Those found are stored before their fees are
    worked out, so that the search runs once.
    """
    known = F.col(cleaning.ID).isNotNull() & F.col("partner").isNotNull() & F.col("amount").isNotNull()
    rows = repaired.where(cleaning.window_usable() & known)
    day = lambda time: F.floor(F.unix_seconds(time.cast("timestamp")) / (3600 * hours * CELL))
    created, amount = F.col("created_at_ist"), F.col("amount").cast("double")
    margin = F.abs(amount) * (percent / 100 * (1 + 1e-9))
    later_end = created + F.make_dt_interval(hours=F.lit(hours))
    originals = rows.select(
        F.col("customer_id").alias("_customer"),
        F.col("partner").alias("_partner"),
        F.struct("created_at_ist", "record_seq", F.col(cleaning.ID).alias("id"), "amount").alias("original"),
        F.explode(F.sequence(day(created), day(later_end))).alias("_day"),
        F.sequence(_amount_band(amount - margin, percent), _amount_band(amount + margin, percent)).alias("_bands"),
    ).withColumn("_band", F.explode("_bands"))
    entries = rows.withColumns({"_day_of": day(created), "_band_of": _amount_band(amount, percent)})
    first = F.col("original")
    order = F.struct("created_at_ist", "record_seq") > F.struct(first["created_at_ist"], first["record_seq"])
    in_time = created <= first["created_at_ist"] + F.make_dt_interval(hours=F.lit(hours))
    alike = F.abs(F.col("amount") - first["amount"]) * 100 <= F.abs(first["amount"]) * percent
    same = (F.col("customer_id") == F.col("_customer")) & (F.col("partner") == F.col("_partner")) & (F.col("_day_of") == F.col("_day")) & (F.col("_band_of") == F.col("_band"))
    columns = ["customer_id", "partner", "amount", "created_at_ist", "maturity_at_ist", "investment_period", "fd_status"]
    found = (
        entries.join(originals, same & order & in_time & alike)
        .groupBy(cleaning.ID)
        .agg(F.max("original").alias("original"), *[F.first(c, ignorenulls=True).alias(c) for c in columns])
    )
    found = checkpointed(found)
    fees = audit.deposit_totals(periods.billing_detail(rates.with_billing_rate(found.drop("original", "customer_id"), card)))
    return found.join(fees, cleaning.ID).select(
        cleaning.ID,
        F.col("original.id").alias("original_id"),
        "customer_id",
        "partner",
        F.col("amount").cast(schema.MONEY).alias("amount"),
        F.col("original.amount").cast(schema.MONEY).alias("original_amount"),
        F.timestamp_diff("SECOND", F.col("original.created_at_ist"), created).alias("seconds_apart"),
        "total_billing",
    )
