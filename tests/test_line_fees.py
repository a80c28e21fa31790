"""Fees of billed lines are worked out per deposit, not per line."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from termbill import schema
from termbill.functions import dates
from termbill.functions.money import accrual_act365
from termbill.operators import cleaning, invoices, periods
from tests.cases import card

WINDOWS = [
    (dt.datetime(2023, 12, 31), dt.datetime(2024, 3, 1)),
    (dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 28)),
    (dt.datetime(2023, 1, 30), dt.datetime(2023, 4, 29)),
    (dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1)),
    (dt.datetime(9999, 11, 3), dt.datetime(9999, 12, 31)),
    (dt.datetime(987, 11, 30), dt.datetime(988, 3, 30)),
]


def _lines(spark):
    amounts = [Decimal("123456.78"), Decimal("-0.05"), None]
    rows = [(a, Decimal("0.003983"), *w) for a in amounts for w in WINDOWS]
    columns = "amount decimal(18,2), billing_rate decimal(7,6), created_at_ist timestamp_ntz, maturity_at_ist timestamp_ntz"
    return periods.billed_lines(spark.createDataFrame(rows, columns))


def test_fees_and_labels_equal_those_of_each_line(spark):
    lines = _lines(spark)
    fee = accrual_act365(F.col("amount"), F.col("billing_rate"), F.col("active_days"))
    wrong = ~F.col("billing_amount").eqNullSafe(fee) | (F.col("month_label") != F.date_format("month_start", "yyyy-MM"))
    months = F.size(dates.months_touched(F.col("start_date"), F.col("end_date")))
    assert lines.where(wrong).count() == 0
    assert lines.where(months > 0).count() == 3 * (4 + 1 + 4 + 1 + 2 + 5)


def test_no_fee_is_divided_after_the_split(spark):
    lines, _ = _lines(spark)._jdf.queryExecution().optimizedPlan().toString().split("Generate explode", 1)
    assert "/ 365" not in lines and "bround" not in lines


def test_no_month_of_an_export_is_worked_out_after_the_split(spark):
    deposits = cleaning.repaired_deposits(spark.createDataFrame([], schema.DEPOSIT_RECORDS))
    plan = invoices.invoice_lines(deposits, card(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "exported_at" in plan and "trunc(" not in plan.split("Generate explode", 1)[0]
