"""Sums and sheets of billed months equal the billed lines, without making each line."""

from pyspark.sql import functions as F

from termbill.functions import dates
from termbill.operators import audit, periods
from tests.helpers import rows
from tests.test_line_fees import WINDOWS

SUMS = {"line_count": "count(*)", "fd_count": "count(transaction_id)", "total_amount": "sum(amount)", "total_active_days": "sum(active_days)", "exact_billing": "sum(billing_amount)"}


def _deposits(spark):
    """Deposits made up for the test, some alike, without an id or without an amount."""
    values = [("a", "100000.05"), ("b", "-3.10"), ("c", None), (None, "7.00")]
    deposits = [(f"{i}-{k}" if i else None, "Flat", a, "0.0612", *w) for k, w in enumerate(WINDOWS) for i, a in values]
    names = ["transaction_id", "partner", "amount", "billing_rate", "created_at_ist", "maturity_at_ist"]
    kinds = {"amount": "decimal(18,2)", "billing_rate": "decimal(7,6)", "created_at_ist": "timestamp_ntz", "maturity_at_ist": "timestamp_ntz"}
    return spark.createDataFrame(deposits, names).withColumns({c: F.col(c).cast(k) for c, k in kinds.items()})


def test_sums_equal_those_of_the_lines(spark):
    lines = periods.billed_lines(_deposits(spark)).groupBy("partner", "month_start")
    want = lines.agg(*[F.expr(f"coalesce({v}, 0)").alias(c) for c, v in SUMS.items()])
    assert rows(periods.month_sums(_deposits(spark))) == rows(want)


def test_withdrawn_deposits_count_against_the_sums(spark):
    both = _deposits(spark).withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
    sums = periods.month_sums(both, F.col("sign"))
    assert sums.count() > 0 and sums.where(" or ".join(f"{c} <> 0" for c in SUMS)).count() == 0


def test_deposits_are_added_up_before_they_are_split(spark):
    plan = periods.month_sums(_deposits(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Generate explode", 1)[1]


def test_sheet_months_equal_the_lines(spark):
    attributes = {c: F.lit(None).cast("double") for c in ("fd_status", "investment_period", "interest_rate", "updated_at_ist", "used_fallback")}
    deposits = _deposits(spark).where("transaction_id is not null").withColumns(attributes)
    sheet = audit.working_sheet(deposits).select("transaction_id", F.inline("months"))
    fee = F.coalesce("billing_amount", F.lit(0).cast("decimal(18,4)"))
    assert rows(sheet) == rows(periods.billed_lines(deposits).select("transaction_id", "month_label", "active_days", fee))


def test_listed_months_equal_the_calendar(spark):
    months = spark.range(1890 * 12, 2210 * 12).select(F.col("id").cast("int").alias("n"))
    first = F.make_date(F.floor(F.col("n") / 12).cast("int"), F.col("n") % 12 + 1, F.lit(1))
    want = (first, F.dayofmonth(F.last_day(first)), F.date_format(first, "yyyy-MM"), F.col("n"))
    got = (dates.first_day_of(F.col("n")), dates.length_of(F.col("n")), dates.label_of(F.col("n")), dates.month_number(first))
    assert months.where(~F.struct(*got).eqNullSafe(F.struct(*want))).count() == 0
