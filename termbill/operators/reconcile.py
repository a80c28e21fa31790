"""Reconcile our monthly partner billing with the partners' own statements.

The scope is every partner of the statement crossed with every month of the
statement; the grid alone decides the rows. Our figures come from the
partner-month summary and theirs from the statement; a missing side counts
as 0. The statement is broadcast once its size has been checked; the
summary, one row per partner and month, is joined as Spark plans it
(adaptive execution broadcasts it at run time when it is small).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions.money import round_money, sum_or_zero
from termbill.sources.sinks import checkpointed
from termbill.sources.tables import bounded_broadcast

# The statement is broadcast to the grid when it has at most this many rows.
MAX_STATEMENT_ROWS = 1_000_000


def statement_months(statement: DataFrame) -> list[str]:
    """The distinct statement months, ascending. The statement is validated, so
    every label is a real ``YYYY-MM`` month, and the calendar bounds the list."""
    return [r["month_label"] for r in statement.select("month_label").distinct().orderBy("month_label").collect()]


def reconciliation_grid(statement: DataFrame) -> DataFrame:
    """``partner, month``: each statement partner with each statement month.

    The months are a short, bounded list, so each distinct partner is expanded
    by exploding that list as a literal array: no join, and the partner side
    stays distributed.
    """
    months = F.array(*[F.lit(m) for m in statement_months(statement)]).cast("array<string>")
    partners = statement.select("partner").distinct()
    return partners.select("partner", F.explode(months).alias("month"))


def reconciliation_lookup(grid: DataFrame, statement: DataFrame, summary: DataFrame) -> DataFrame:
    """Every grid cell with the partner's figures and ours; a missing side is 0."""
    theirs = statement.select(
        "partner",
        F.col("month_label").alias("month"),
        "partner_billing",
        "partner_fd_count",
    )
    ours = summary.select(
        "partner",
        F.col("month_label").alias("month"),
        F.col("total_billing").alias("our_billing"),
        F.col("fd_count").alias("our_fd_count"),
    )
    matched = grid.join(bounded_broadcast(theirs, MAX_STATEMENT_ROWS), ["partner", "month"], "left").join(
        ours, ["partner", "month"], "left"
    )
    return matched.select(
        "partner",
        "month",
        F.coalesce(F.col("partner_billing"), F.lit(0)).cast(schema.MONEY).alias("partner_billing"),
        F.coalesce(F.col("partner_fd_count"), F.lit(0)).cast("bigint").alias("partner_fd_count"),
        F.coalesce(F.col("our_billing"), F.lit(0)).cast(schema.SUM_MONEY).alias("our_billing"),
        F.coalesce(F.col("our_fd_count"), F.lit(0)).cast("bigint").alias("our_fd_count"),
    )


def half_even_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half to even to a whole number, exactly.

    Both inputs are whole decimals. Integer division and its remainder avoid
    the intermediate rounding of a decimal quotient.
    """
    n = F.abs(numerator).cast("decimal(38,0)")
    d = F.abs(denominator).cast("decimal(38,0)")
    q = ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")
    r = n - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    magnitude = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    negative = (numerator < 0) != (denominator < 0)
    return F.when(negative, -magnitude).otherwise(magnitude).cast("decimal(38,0)")


def billing_diff_pct(ours: Column, theirs: Column) -> Column:
    """``(ours / theirs - 1) x 100`` at one decimal, half to even; 0 when theirs is 0."""
    # In tenths of a percent: 1000 x (ours - theirs) / theirs, with both sides in cents.
    safe_theirs = F.when(theirs == 0, F.lit(1)).otherwise(theirs)
    tenths = half_even_quotient((ours - theirs) * F.lit(100000), safe_theirs * F.lit(100))
    pct = (tenths.cast("decimal(38,1)") / F.lit(10)).cast("decimal(18,1)")
    return F.when(theirs == 0, F.lit(0).cast("decimal(18,1)")).otherwise(pct)


def reconciliation_variance(matched: DataFrame, note: str = schema.RECONCILIATION_NOTE) -> DataFrame:
    """Adds ``billing_diff``, ``billing_diff_pct``, ``fd_count_diff`` and a constant ``note``."""
    ours, theirs = F.col("our_billing"), F.col("partner_billing")
    return matched.select(
        "partner",
        "month",
        "partner_billing",
        "partner_fd_count",
        "our_billing",
        "our_fd_count",
        (ours - theirs).cast(schema.SUM_MONEY).alias("billing_diff"),
        billing_diff_pct(ours, theirs).alias("billing_diff_pct"),
        (F.col("our_fd_count") - F.col("partner_fd_count")).cast("bigint").alias("fd_count_diff"),
        F.lit(note).alias("note"),
    )


def reconciliation_digest(variance: DataFrame) -> DataFrame:
    """The short view: both billings and the differences."""
    return variance.select(
        "partner",
        "month",
        "partner_billing",
        "our_billing",
        "billing_diff",
        "billing_diff_pct",
        "fd_count_diff",
    )


# Deposit status meaning the depositor withdrew early; partners leave such
# deposits out of their own monthly figures.
WITHDRAWN_STATUS = "WITHDRAW"
# Note attached to the reconciliation that leaves withdrawn deposits out.
WITHOUT_WITHDRAWALS_NOTE = "Our calc excludes WITHDRAW FDs, as the partner does"


def withdrawn(status: Column) -> Column:
    """True for a withdrawn deposit; case and surrounding spaces are ignored,
    and a missing status is not withdrawn."""
    return F.coalesce(F.upper(F.trim(status)) == F.lit(WITHDRAWN_STATUS), F.lit(False))


def without_withdrawals(deposits: DataFrame) -> DataFrame:
    """The deposits, or their billed lines, that were not withdrawn."""
    return deposits.where(~withdrawn(F.col("fd_status")))


#: What deposits are grouped by to explain a gap.
GAP_GROUPS = ("fd_status", "tenure_months", "channel")


def gap_drivers(variance: DataFrame, lines: DataFrame) -> DataFrame:
    """Groups of deposits ranked by how well leaving them out would explain why we bill
    more than the partner's statement says.

    ``lines`` are billed lines with the columns of ``GAP_GROUPS``. They are added up once
    by all three; the pairs and single groups are made from these few sums.
    """
    cells = variance.where("partner_billing != 0 and billing_diff > 0").select("partner", "month", "billing_diff", "fd_count_diff")
    # These few rows take all billed lines to make, so they are stored before they are counted and joined.
    cells = bounded_broadcast(checkpointed(cells), MAX_STATEMENT_ROWS)
    named = lines.select("partner", F.col("month_label").alias("month"), *GAP_GROUPS, "transaction_id", "billing_amount")
    sums = named.join(cells, ["partner", "month"]).groupBy("partner", "month", "billing_diff", "fd_count_diff", *GAP_GROUPS).agg(
        F.count("transaction_id").alias("fds"), sum_or_zero(F.col("billing_amount"), schema.SUM_FEE).alias("fees")
    )
    sets = [s for n in range(1, len(GAP_GROUPS) + 1) for s in combinations(GAP_GROUPS, n)]
    kinds = {c: sums.schema[c].dataType for c in GAP_GROUPS}
    chosen = F.array(*[
        F.struct(F.lit("+".join(s)).alias("grouped_by"), *[(F.col(c) if c in s else F.lit(None).cast(kinds[c])).alias(f"_{c}") for c in GAP_GROUPS])
        for s in sets
    ])
    spread = sums.select("partner", "month", "billing_diff", "fd_count_diff", "fds", "fees", F.inline(chosen))
    keys = ["partner", "month", "grouped_by", *[f"_{c}" for c in GAP_GROUPS]]
    groups = spread.groupBy(*keys, "billing_diff", "fd_count_diff").agg(F.sum("fds").alias("fd_count"), round_money(F.sum("fees")).alias("group_billing"))
    left = (F.col("billing_diff") - F.col("group_billing")).cast(schema.SUM_MONEY)
    rank = F.rank().over(Window.partitionBy("partner", "month", "grouped_by").orderBy(F.abs("remaining_gap")))
    return groups.withColumn("remaining_gap", left).select(
        "partner",
        "month",
        "grouped_by",
        *[F.col(f"_{c}").alias(c) for c in GAP_GROUPS],
        "fd_count",
        "group_billing",
        "remaining_gap",
        (F.col("fd_count_diff") - F.col("fd_count")).alias("remaining_fd_gap"),
        rank.cast("bigint").alias("gap_rank"),
    )
