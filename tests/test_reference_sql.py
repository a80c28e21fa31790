"""Every query with reference SQL returns exactly the rows DuckDB computes
from the same tables by an independent formulation."""

import pytest

from termbill.plans import queries, reference_sql
from tests.helpers import duck_rows, rows

NAMES = sorted(reference_sql.all_queries())
# Steps that every later report builds on, checked again on the table copy
# with nulls, repeated rows and repeated keys.
CORE = [
    "dedup_keep_first", "dedup_discards", "filter_valid_windows", "dropped_deposits",
    "rate_resolve", "rate_nearest_tenure", "billing_detail", "partner_month_summary",
    "load_audit", "deposit_totals", "reconciliation_variance", "deposit_csv_ingest",
    "deposit_csv_quarantine", "csv_file_audit", "scan_deposits_csv",
    "reconciliation_without_withdrawals", "partner_invoices", "deposit_book_movement", "misnamed_partner_fees",
    "partner_peak_exposure", "rolling_active_customers", "double_entries", "maturity_tenure_audit",
    "reconciliation_gap_drivers", "customer_holding_periods",
]


def _check(spark, folder, name):
    got = getattr(queries, name)(spark, folder)
    names, expected = duck_rows(folder, reference_sql.query_sql(name))
    assert got.columns == names
    assert rows(got) == expected


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)
