"""Monthly partner invoices that never reopen an earlier month.

Each billed line is invoiced once: in its own month, or in the month in which the
deposit was exported if that is later. A deposit that arrives late is thus billed
in arrears on the next invoice, and invoices already sent stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.functions import dates
from termbill.functions.money import round_money, sum_or_zero
from termbill.operators import periods, rates
from termbill.operators.cleaning import VALID_COLUMNS, window_usable
from termbill.sources.tables import bounded_broadcast


def invoice_lines(repaired: DataFrame, card: DataFrame) -> DataFrame:
    """The billed lines of rated partners (exact names) with their ``invoice_month``.

    ``repaired`` holds one row per deposit with its ``exported_at``; a missing one
    counts as in time. ``last_on_invoice`` marks one line per deposit and invoice,
    the latest, so that deposits are counted without telling ids apart again.
    """
    rated = bounded_broadcast(card.select("partner").distinct(), rates.MAX_BROADCAST_PARTNERS)
    deposits = repaired.where(window_usable()).select(*VALID_COLUMNS, "exported_at").join(rated, "partner", "left_semi")
    exported, end = (dates.month_number(dates.to_billing_date(F.col(c))) for c in ("exported_at", "maturity_at_ist"))
    deposits = deposits.select("*", exported.alias("_exported"), end.alias("_last_month"))
    lines = periods.billed_lines(rates.with_billing_rate(deposits, card))
    invoiced = F.greatest("month_no", "_exported")
    last = F.least(invoiced, F.col("_last_month"))
    return lines.select(
        *periods.DETAIL_COLUMNS,
        dates.label_of(invoiced).alias("invoice_month"),
        (F.col("month_no") == last).alias("last_on_invoice"),
    )


def partner_invoices(lines: DataFrame) -> DataFrame:
    """One invoice per partner and month with a line.

    ``current_billing`` holds the fees of the month itself and ``arrears_billing``
    those of earlier months, each an exact sum rounded half to even at 2 decimals;
    ``invoice_total`` adds the two rounded values.
    """
    current = F.col("month_label") == F.col("invoice_month")

    def fees(which: Column) -> Column:
        return round_money(sum_or_zero(F.when(which, F.col("billing_amount")), schema.SUM_FEE))

    bills = lines.groupBy("partner", "invoice_month").agg(
        F.count(F.when(F.col("last_on_invoice"), F.col("transaction_id"))).alias("fd_count"),
        fees(current).alias("current_billing"),
        fees(~current).alias("arrears_billing"),
    )
    total = F.col("current_billing") + F.col("arrears_billing")
    return bills.withColumn("invoice_total", total.cast(schema.SUM_MONEY))
