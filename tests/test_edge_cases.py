"""Worked cases: one export file whose lines each exercise a billing rule."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from termbill.operators.reconcile import withdrawn
from termbill.plans.run import BillingRun
from termbill.sources import csv_lines
from tests import cases


@pytest.fixture(scope="module")
def run(spark):
    typed = csv_lines.typed_lines(cases.lines(spark, cases.EDGE_LINES))
    deposits = csv_lines.ingested(typed)
    return BillingRun(deposits, cases.card(spark), order=("file_name", "line_no"))


def test_audit_counts(run):
    audit = run.load_audit.first().asDict()
    assert audit == {
        "raw_rows": 18,
        "unique_deposits": 15,
        "duplicate_rows": 3,
        "fallback_rows": 4,
        "valid_deposits": 12,
        "dropped_deposits": 3,
        "line_items": 15,
    }


def test_dropped_reasons(run):
    dropped = {r["transaction_id"]: r["reason"] for r in run.dropped.collect()}
    assert dropped == {"bad_first": "no_end", "both_early": "inverted", "no_start": "no_start"}


EXPECTED_DETAIL = {
    ("span", "2025-01"): (17, Decimal("23.2877")),
    ("span", "2025-02"): (28, Decimal("38.3562")),
    ("span", "2025-03"): (10, Decimal("13.6986")),
    ("same_day", "2025-01"): (1, Decimal("1.3699")),
    ("leap", "2024-02"): (29, Decimal("39.7260")),
    ("year_end", "2024-12"): (1, Decimal("1.3699")),
    ("year_end", "2025-01"): (1, Decimal("1.3699")),
    ("no_end", "2025-01"): (6, Decimal("8.2192")),
    ("hour_early", "2025-01"): (2, Decimal("2.7397")),
    ("unrated", "2025-01"): (2, Decimal("0.0000")),
    ("no_partner", "2025-01"): (2, Decimal("0.0000")),
    ("no_amount", "2025-01"): (2, None),
    ("tie_down", "2099-06"): (1, Decimal("0.0000")),
    ("tie_up", "2099-06"): (1, Decimal("0.0002")),
    (None, "2025-01"): (1, Decimal("1.0000")),
}


def test_billed_lines(run):
    got = {
        (r["transaction_id"], r["month_label"]): (r["active_days"], r["billing_amount"])
        for r in run.detail.collect()
    }
    assert got == EXPECTED_DETAIL


def test_elapsed_days(run):
    from termbill.operators import audit

    got = {r["transaction_id"]: r["days_diff"] for r in audit.elapsed_days(run.valid).collect()}
    assert got["span"] == 53 and got["same_day"] == 0 and got["leap"] == 28
    assert got["year_end"] == 0 and got["no_end"] == 5 and got["hour_early"] == 1


EXPECTED_SUMMARY = {
    ("Flat A", "2024-02"): (1, Decimal("100000.00"), 29, Decimal("39.73")),
    ("Flat A", "2024-12"): (1, Decimal("100000.00"), 1, Decimal("1.37")),
    ("Flat A", "2025-01"): (5, Decimal("500000.00"), 27, Decimal("36.99")),
    ("Flat A", "2025-02"): (1, Decimal("100000.00"), 28, Decimal("38.36")),
    ("Flat A", "2025-03"): (1, Decimal("100000.00"), 10, Decimal("13.70")),
    ("Flat A", "2099-06"): (2, Decimal("14.60"), 2, Decimal("0.00")),
    ("Flat B", "2025-01"): (1, Decimal("0.00"), 2, Decimal("0.00")),
    ("Flat D", "2025-01"): (0, Decimal("365000.00"), 1, Decimal("1.00")),
    ("Unrated G", "2025-01"): (1, Decimal("100000.00"), 2, Decimal("0.00")),
}


def test_partner_month_summary(run):
    got = {
        (r["partner"], r["month_label"]): (
            r["fd_count"], r["total_amount"], r["total_active_days"], r["total_billing"]
        )
        for r in run.summary.collect()
    }
    assert got == EXPECTED_SUMMARY


def test_months_spanned_counts_billed_months(run):
    totals = {r["partner"]: r["months_spanned"] for r in run.totals.collect()}
    assert totals["Flat A"] == 6


def test_unrated_partner_has_no_pivot_column(run):
    columns = run.combined.columns
    assert "unrated_g" not in columns and "flat_a" in columns and columns[-1] == "grand_total"


def test_working_sheet_null_id_has_no_month_cells(run):
    sheet = run.working_sheet
    null_row = sheet.where("transaction_id IS NULL").first()
    assert null_row["total_billing"] is None and null_row["months"] is None
    span = sheet.where("transaction_id = 'span'").first()
    assert span["total_active_days"] == 55
    assert {m["month_label"]: m["active_days"] for m in span["months"]}["2025-02"] == 28
    assert span["total_billing"] == Decimal("75.3425")


# (partner, tenure) -> expected rate; 'flat a' differs in case from 'Flat A'.
TIER_CASES = [
    ("Flat A", 36.0, "0.005000"),
    ("Tiered E", 15.0, "0.003644"),
    ("Tiered E", None, "0.003983"),
    ("Tiered E", -3.0, "0.003983"),
    ("Tiered E", 13.5, "0.003644"),
    ("Tiered E", 16.5, "0.003644"),
    ("Tiered E", 21.0, "0.003983"),
    ("Tiered E", 21.5, "0.005763"),
    ("Tiered E", 60.0, "0.005763"),
    ("Tiered F", 27.0, "0.002600"),
    ("Tiered F", 28.0, "0.010200"),
    ("flat a", 12.0, "0.000000"),
    ("Unrated G", 12.0, "0.000000"),
    (None, 12.0, "0.000000"),
]


def test_rate_lookup_table(spark):
    from termbill.operators import rates

    deposits = spark.createDataFrame(
        [(f"d{i}", p, t) for i, (p, t, _) in enumerate(TIER_CASES)],
        "transaction_id string, partner string, investment_period double",
    )
    got = {r["transaction_id"]: r["billing_rate"] for r in rates.rate_resolve(deposits, cases.card(spark)).collect()}
    assert got == {f"d{i}": Decimal(rate) for i, (_, _, rate) in enumerate(TIER_CASES)}


def test_withdrawn_status_ignores_case_and_spaces(spark):
    statuses = ["WITHDRAW", " withdraw ", "Withdraw", "WITHDRAWN", "OPEN", None]
    df = spark.createDataFrame([(s,) for s in statuses], "fd_status string")
    got = [r["w"] for r in df.select(withdrawn(F.col("fd_status")).alias("w")).collect()]
    assert got == [True, True, True, False, False, False]
