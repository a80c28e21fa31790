"""Percentiles of deposit sizes that add up from months to quarters and years.

Percentiles of months can't be averaged into those of a year. So each partner-month keeps
a sketch of its deposits' amounts, of bounded size however many there are, and longer
periods merge the stored sketches instead of reading deposits again.

A period of at most ``ACCURACY`` deposits has exact percentiles. Beyond that, a value's
rank is off by about 0.1 % of the deposits, and may differ between runs by as much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions import dates
from termbill.functions.tables import rows_of

#: Values that a sketch keeps at its widest level.
ACCURACY = 2048
PERCENTS = (10, 25, 50, 75, 90, 99)


def size_sketches(valid: DataFrame) -> DataFrame:
    """``partner, month_start, sketch``: amounts, in hundredths, of the deposits opened in
    a month. Deposits without a partner or an amount are left out."""
    opened = valid.where("partner is not null and amount is not null").select(
        "partner",
        dates.month_start(dates.to_billing_date(F.col("created_at_ist"))).alias("month_start"),
        (F.col("amount") * 100).cast("long").alias("size"),
    )
    return opened.groupBy("partner", "month_start").agg(F.kll_sketch_agg_bigint("size", ACCURACY).alias("sketch"))


def size_percentiles(sketches: DataFrame) -> DataFrame:
    """Each partner's deposits and percentiles of their sizes, by month, quarter and year.

    A percentile is the smallest amount that at least this share of deposits don't exceed.
    """
    month = F.col("month_start")
    year = F.year(month).cast("string")
    periods = rows_of(
        ["period_type", "period"],
        [F.lit("month"), dates.month_label(month)],
        [F.lit("quarter"), F.concat(year, F.lit("-Q"), F.quarter(month).cast("string"))],
        [F.lit("year"), year],
    )
    merged = (
        sketches.select("partner", "sketch", F.inline(periods))
        .groupBy("partner", "period_type", "period")
        .agg(F.kll_merge_agg_bigint("sketch", ACCURACY).alias("sketch"))
    )
    values = F.kll_sketch_get_quantile_bigint("sketch", F.array(*[F.lit(p / 100) for p in PERCENTS]))
    return merged.withColumn("sizes", values).select(
        "partner",
        "period_type",
        "period",
        F.kll_sketch_get_n_bigint("sketch").alias("fd_count"),
        *[(F.col("sizes")[k].cast("decimal(20,0)") / 100).cast(schema.MONEY).alias(f"p{p}") for k, p in enumerate(PERCENTS)],
    )
