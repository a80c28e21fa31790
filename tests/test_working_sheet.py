"""The per-deposit sheet and matrices hold exactly the billed lines, cell by cell."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from termbill.operators import audit
from termbill.plans import queries


def _lines(run):
    rows = run.detail.where(F.col("transaction_id").isNotNull()).collect()
    return {
        (r["transaction_id"], r["month_label"]): (r["active_days"], r["billing_amount"] or Decimal(0)) for r in rows
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sheet_months_equal_billed_lines(spark, data_dir, folder):
    run = queries.billing_run(spark, f"{data_dir}/{folder}")
    lines, rows = _lines(run), run.working_sheet.collect()
    assert len(rows) == run.valid.count()
    cells = {}
    for row in rows:
        if row["transaction_id"] is None:
            assert row["total_billing"] is None and row["months"] is None
            continue
        for m in row["months"]:
            cells[(row["transaction_id"], m["month_label"])] = (m["active_days"], m["billing_amount"])
        assert row["total_active_days"] == sum(m["active_days"] for m in row["months"])
        assert row["total_billing"] == sum(m["billing_amount"] for m in row["months"])
    assert cells == lines


def test_matrices_equal_billed_lines(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines = _lines(queries.billing_run(spark, folder))
    for k, (query, prefix) in enumerate(((queries.pivot_days, "days"), (queries.pivot_billing, "billing"))):
        cells = {}
        for row in query(spark, folder).collect():
            for m in range(1, 13):
                cells[(row["transaction_id"], f"{row['year']:04d}-{m:02d}")] = row[f"{prefix}_{m:02d}"]
        assert all(cells[key] == value[k] for key, value in lines.items())
        assert all(value == 0 for key, value in cells.items() if key not in lines)


def test_window_sheet_shows_the_asked_months_only(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines, months = _lines(queries.billing_run(spark, folder)), audit.month_range("2024-11", "2025-02")
    assert months == ["2024-11", "2024-12", "2025-01", "2025-02"]
    sheet = queries.working_sheet_window(spark, folder, "2024-11", "2025-02")
    assert len(sheet.columns) == 14 + 2 * len(months)
    for row in sheet.where("transaction_id is not null").collect():
        for m in months:
            suffix = m.replace("-", "_")
            expected = lines.get((row["transaction_id"], m), (0, Decimal(0)))
            assert (row[f"days_{suffix}"], row[f"billing_{suffix}"]) == expected
