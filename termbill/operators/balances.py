"""Partners' deposit principal and customers over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions import dates
from termbill.functions.money import sum_or_zero
from termbill.functions.tables import rows_of
from termbill.operators import periods


def deposit_book_movement(valid: DataFrame) -> DataFrame:
    """Opening balance, opened, ended and closing balance per partner and month.

    A month has a row if a deposit of the partner is active in it, both ends
    included. A deposit that ends in the month it was opened counts in both; a
    missing amount counts 0. Only partial sums per partner and month are shuffled.
    """
    months = periods.explode_months(periods.with_window_dates(valid.where(F.col("partner").isNotNull())))
    opened, ended = (dates.month_start(F.col(c)) == F.col("month_start") for c in ("start_date", "end_date"))

    def total(which: Column) -> Column:
        return sum_or_zero(F.when(which, F.col("amount")), schema.SUM_MONEY)

    moved = months.groupBy("partner", "month_start").agg(
        total(~opened).alias("opening_balance"), total(opened).alias("opened"), total(ended).alias("ended")
    )
    closing = F.col("opening_balance") + F.col("opened") - F.col("ended")
    return moved.select(
        "partner",
        dates.month_label(F.col("month_start")).alias("month_label"),
        "opening_balance",
        "opened",
        "ended",
        closing.cast(schema.SUM_MONEY).alias("closing_balance"),
    )


def peak_exposure(valid: DataFrame) -> DataFrame:
    """The highest principal each partner held on one day, and the first such day.

    The total changes only when deposits start or end. These changes are added up by
    partner and day before they are put in order, so the running sums go over days, not
    deposits, however large a partner is. A missing amount counts 0.
    """
    amount, named = F.coalesce("amount", F.lit(0)), F.col("transaction_id").isNotNull().cast("int")
    dated = periods.with_window_dates(valid.where("partner is not null"))
    changes = rows_of(
        ["day", "amount", "held", "fds"],
        [F.col("start_date"), amount, F.lit(1), named],
        [F.date_add("end_date", 1), -amount, F.lit(-1), -named],
    )
    daily = dated.select("partner", F.inline(changes)).groupBy("partner", "day").agg(*[F.sum(c).alias(c) for c in ("amount", "held", "fds")])
    so_far = Window.partitionBy("partner").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("partner", "day", *[F.sum(c).over(so_far).alias(c) for c in ("amount", "held", "fds")])
    best = F.max(F.struct("amount", (-F.unix_date("day")).alias("early"), "day", "fds")).alias("best")
    return (
        running.where("held > 0")
        .groupBy("partner")
        .agg(best)
        .select(
            "partner",
            F.col("best.day").alias("peak_date"),
            F.col("best.amount").cast(schema.SUM_MONEY).alias("peak_principal"),
            F.col("best.fds").cast("bigint").alias("fd_count"),
        )
    )


def rolling_active_customers(usable: DataFrame) -> DataFrame:
    """Distinct customers of each partner per month, and over the twelve months up to it.

    Of each deposit, only the months that the customer's earlier ones don't cover add to
    the count: the customer comes with the first and goes after the last of them. For the
    yearly count, a deposit covers eleven more months. So deposits are never split into
    months, and the counts are running sums of those who come and go.
    """
    dated = periods.with_window_dates(usable.where("partner is not null"))
    first, last = (F.year(c) * 12 + F.month(c) - 1 for c in ("start_date", "end_date"))
    held = dated.groupBy("partner", "customer_id", first.alias("first")).agg(F.max(last).alias("last"))
    earlier = Window.partitionBy("partner", "customer_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = held.withColumn("covered", F.max("last").over(earlier)).where("covered is null or last > covered")
    changes = rows_of(
        ["month", "active", "recent"],
        [F.greatest(F.col("first"), F.col("covered") + 1), F.lit(1), F.lit(0)],
        [F.col("last") + 1, F.lit(-1), F.lit(0)],
        [F.greatest(F.col("first"), F.col("covered") + 12), F.lit(0), F.lit(1)],
        [F.col("last") + 12, F.lit(0), F.lit(-1)],
    )
    sums = covered.select("partner", F.inline(changes)).groupBy("partner", "month").agg(*[F.sum(c).alias(c) for c in ("active", "recent")])
    by_month = Window.partitionBy("partner").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    counts = sums.select(
        "partner",
        "month",
        F.sum("active").over(so_far).alias("month_customers"),
        F.sum("recent").over(so_far).alias("year_customers"),
        F.lead("month").over(by_month).alias("next"),
    )
    # Counts hold until the next month in which one changes.
    months = counts.where("month_customers > 0").withColumn("month", F.explode(F.sequence(F.col("month"), F.col("next") - 1)))
    date = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return months.select("partner", dates.month_label(date).alias("month_label"), "month_customers", "year_customers")


def holding_periods(usable: DataFrame) -> DataFrame:
    """The unbroken periods in which each customer held at least one deposit.

    A period goes on while another deposit is active on the same or the next day.
    Deposits are first added up by customer and opening day, so the latest end so far
    is a running maximum over days, not deposits, however many a customer has. A missing
    amount counts 0.
    """
    dated = periods.with_window_dates(usable.where("customer_id is not null"))
    opened = dated.groupBy("customer_id", "start_date").agg(
        F.max("end_date").alias("end_date"), F.count("transaction_id").alias("fds"), F.sum("amount").alias("amount")
    )
    by_day = Window.partitionBy("customer_id").orderBy("start_date")
    latest_end = F.max("end_date").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_date") > F.date_add(latest_end, 1), F.lit(True)).cast("int")
    numbered = opened.withColumn("begins", begins).withColumn(
        "period", F.sum("begins").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    )
    held = numbered.groupBy("customer_id", "period").agg(
        F.min("start_date").alias("held_from"),
        F.max("end_date").alias("held_to"),
        F.sum("fds").alias("fd_count"),
        sum_or_zero(F.col("amount"), schema.SUM_MONEY).alias("total_amount"),
    )
    days = F.date_diff("held_to", "held_from") + 1
    return held.select("customer_id", "held_from", "held_to", days.alias("held_days"), "fd_count", "total_amount")
