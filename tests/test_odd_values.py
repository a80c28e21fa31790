"""Fields, names, months and numbers of unusual size or form."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from termbill.operators import cleaning, reports
from termbill.operators.ordering import number_rows
from termbill.plans import queries
from termbill.plans.run import BillingRun, publish_billing_run
from termbill.sources import csv_lines, sinks


def _fields(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(csv_lines.raw_fields(F.col("line"))).first()[0]


def test_quoted_fields_of_any_length(spark):
    inside = 'a "quoted", part' * 4000
    line = 'x,"' + inside.replace('"', '""') + '",,end'
    assert _fields(spark, line) == ["x", inside, "", "end"]


def test_text_after_a_closing_quote_is_kept(spark):
    assert _fields(spark, '"P"x,"a,b" c,""') == ["Px", "a,b c", ""]


@pytest.mark.parametrize(
    "value, pattern",
    [
        ("2025-01-01 10:00", csv_lines.TIMESTAMP_PATTERN),
        ("12.5", csv_lines.NUMBER_PATTERN),
        ("100.25", csv_lines.MONEY_PATTERN),
    ],
)
def test_a_trailing_carriage_return_is_not_valid(spark, value, pattern):
    df = spark.createDataFrame([(value,), (value + "\r",), (value + "\n",)], "v string")
    assert [r[0] for r in df.select(F.col("v").rlike(pattern)).collect()] == [True, False, False]


def test_row_numbers_of_a_large_table_with_other_columns(spark):
    n = 300_000
    rows = spark.range(n, numPartitions=13).select(
        (F.col("id") * 7919 % n).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("a"), F.rand(3).alias("b")
    )
    numbered = number_rows(rows, F.col("key").desc())
    wrong = numbered.where(F.col("row_no") != F.lit(n) - F.col("key"))
    assert numbered.count() == n and wrong.isEmpty()


def test_partner_columns_keep_apart(spark):
    names = ["Flat A", "Flat-A", "Crédit `Nord`", "Month"]
    rows = [(name, "2025-01", Decimal(k + 1)) for k, name in enumerate(names)]
    billable = spark.createDataFrame(rows, "partner string, month_label string, total_billing decimal(28,2)")
    row = reports.combined_summary(billable).first().asDict()
    assert row == {
        "month": "2025-01",
        "crédit_nord_": Decimal(3),
        "flat_a": Decimal(1),
        "flat_a_2": Decimal(2),
        "month_2": Decimal(4),
        "grand_total": Decimal(10),
    }


def test_discards_of_a_frequent_id(spark):
    rows = spark.range(20_000).select(F.lit("hot").alias("transaction_id"), F.col("id").alias("record_seq"))
    rows = rows.union(rows.where("record_seq < 2")).union(spark.createDataFrame([(None, 5), (None, 7)], "transaction_id string, record_seq long"))
    found = cleaning.dedup_discards(rows)
    assert found.where("transaction_id = 'hot'").count() == 20_001
    assert found.where("exact_copy").collect() == [(0, "hot", 0, True)]
    assert found.where("transaction_id is null").collect() == [(7, None, 5, False)]


def _run(spark, folder, **changes):
    run = queries.billing_run(spark, folder)
    raw = run.raw
    for column, value in changes.items():
        raw = raw.withColumn(column, value)
    return BillingRun(raw, run._card, run._statement, run.order)


def test_a_failed_run_leaves_all_earlier_reports(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    # One deposit without an end: its maturity is the last day there is.
    endless = F.when(F.col("record_seq") == 3, F.lit(dt.datetime(9999, 12, 31))).otherwise(F.col("maturity_at_ist"))
    publish_billing_run(spark, _run(spark, folder, maturity_at_ist=endless.cast("timestamp_ntz")), scratch)
    first = sinks.current_run(spark, scratch, "load_audit")
    broken = _run(spark, folder)
    broken._statement = broken._statement.withColumn("partner_billing", F.raise_error(F.lit("made to fail")).cast("decimal(18,2)"))
    with pytest.raises(Exception, match="made to fail"):
        publish_billing_run(spark, broken, scratch)
    reports_of_run = ("load_audit", "dropped_deposits", "detail", "working_sheet", "partner_reports")
    assert {sinks.current_run(spark, scratch, name) for name in reports_of_run} == {first}
