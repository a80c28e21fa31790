"""Publishing, numbering and the shape of the planned jobs."""

from pyspark.sql import functions as F

from termbill.operators.ordering import number_rows
from termbill.plans import queries
from termbill.plans.run import BillingRun, publish_partner_reports
from termbill.sources import csv_lines, sinks
from tests import cases


def test_row_numbers_are_dense_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    numbered = number_rows(df, F.col("k").desc()).collect()
    assert [r["row_no"] for r in numbered] == list(range(1, 5001))
    assert [r["k"] for r in numbered] == list(range(4999, -1, -1))


def test_rerun_replaces_published_reports(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    sinks.publish_reports(spark, {"r": first}, scratch, sinks.new_run_id())
    assert sorted(r.x for r in sinks.read_published(spark, scratch, "r").collect()) == [1, 2]
    sinks.publish_reports(spark, {"r": second}, scratch, sinks.new_run_id())
    assert [r.x for r in sinks.read_published(spark, scratch, "r").collect()] == [3]


def test_partner_reports_are_split_by_full_name(spark, scratch):
    # 'Flat A' and 'FlatA' share the slug 'FlatA' and still get parts of their own
    card_rows = cases.CARD_ROWS + [("FlatA", None, cases.CARD_ROWS[0][2], "Provided")]
    card = spark.createDataFrame(card_rows, "partner string, tenure_months int, annual_rate decimal(7,6), source string")
    texts = list(cases.EDGE_LINES) + [
        "other,FlatA,OPEN,7,12,2025-01-15 10:00:00,2025-01-16 10:00:00,,100000,,",
    ]
    deposits = csv_lines.ingested(csv_lines.typed_lines(cases.lines(spark, texts)))
    run = BillingRun(deposits, card, order=("file_name", "line_no"))
    written = publish_partner_reports(spark, run, scratch, sinks.new_run_id())
    assert sorted(written.select("partner").distinct().toPandas()["partner"]) == ["Flat A", "Flat B", "Flat D", "FlatA"]
    part = spark.read.parquet(sinks.run_path(scratch, sinks.current_run(spark, scratch, "partner_reports"), "partner_reports"))
    assert part.where(F.col("partner") == "FlatA").count() == 1
    assert "partner" in part.columns  # the partition column, taken from the folder name


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_no_nested_loop(spark, data_dir):
    summary = queries.partner_month_summary(spark, f"{data_dir}/sf0.001")
    plan = _plan(summary)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "WindowGroupLimit" in plan  # first row per id is limited before the shuffle


def test_scan_reads_only_needed_columns(spark, data_dir):
    summary = queries.partner_month_summary(spark, f"{data_dir}/sf0.001")
    scan = summary._jdf.queryExecution().executedPlan().toString()
    assert "remarks" not in scan and "customer_id" not in scan


def test_sheet_shuffles_deposits_only_to_deduplicate(spark, data_dir):
    sheet = queries.working_sheet(spark, f"{data_dir}/sf0.001")
    plan = _plan(sheet)
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1
    assert "SortMergeJoin" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reconciliation_has_no_product_join(spark, data_dir):
    plan = _plan(queries.reconciliation_variance(spark, f"{data_dir}/sf0.001"))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_deposit_totals_reuse_the_deduplication_partitioning(spark, data_dir):
    plan = _plan(queries.deposit_totals(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1


def test_rows_are_counted_as_they_are_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "read_run_report", None)
    numbers = spark.range(10).withColumn("part", F.col("id") % 3)
    reports = {"all": numbers.orderBy("id"), "none": numbers.where("id < 0"), "parted": numbers}
    counts = sinks.write_reports(spark, reports, scratch, sinks.new_run_id(), {"parted": ["part"]})
    assert counts == {"all": 10, "none": 0, "parted": 10}
