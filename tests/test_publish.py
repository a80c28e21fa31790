"""A published billing run reads back as exactly the rows of each report's query."""

import pytest

from termbill.plans import queries
from termbill.plans import run as runs
from termbill.sources import sinks, tables
from tests import cases
from tests.helpers import rows

PUBLISHED_AS = {
    "combined_summary": queries.combined_summary,
    "all_partners_summary": queries.sort_summary,
    "grand_totals": queries.sort_partner_totals,
    "reconciliation": queries.reconciliation_variance,
    "rate_reference": queries.rate_reference,
    "working_sheet": queries.working_sheet,
    "detail": queries.billing_detail,
    "load_audit": queries.load_audit,
    "dropped_deposits": queries.dropped_deposits,
}


def test_published_reports_read_back_as_their_queries(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    summary = runs.publish_billing_run(spark, queries.billing_run(spark, folder), scratch)
    assert rows(summary) == rows(queries.partner_month_summary(spark, folder))
    first_run = sinks.current_run(spark, scratch, "detail")
    for report, query in PUBLISHED_AS.items():
        got = sinks.read_published(spark, scratch, report)
        want = query(spark, folder)
        assert got.columns == want.columns, report
        assert rows(got) == rows(want), report
    billable = queries.billable_summary(spark, folder)
    parts = sinks.read_published(spark, scratch, "partner_reports").select(*billable.columns)
    assert rows(parts) == rows(billable)

    # a rerun becomes what readers see; the earlier run's files stay as they were
    runs.publish_billing_run(spark, queries.billing_run(spark, folder), scratch)
    second_run = sinks.current_run(spark, scratch, "detail")
    assert second_run > first_run
    assert sinks.read_published(spark, scratch, "detail").count() == queries.billing_detail(spark, folder).count()


def test_a_failed_billing_run_leaves_the_earlier_ingest_current(spark, data_dir, scratch):
    card, statement = cases.card(spark), tables.read_partner_statements(spark, f"{data_dir}/sf0.001")
    first = cases.lines(spark, cases.EDGE_LINES)
    runs.monthly_billing_from_csv(spark, first, card, statement, scratch)
    reports = ("deposit_csv_ingest", "csv_file_audit", "all_partners_summary")
    before = [sinks.current_run(spark, scratch, r) for r in reports]
    assert before[0] is not None and len(set(before)) == 1
    with pytest.raises(tables.InvalidInputError):
        runs.monthly_billing_from_csv(spark, cases.lines(spark, cases.EDGE_LINES[:3]), card, statement.union(statement), scratch)
    assert [sinks.current_run(spark, scratch, r) for r in reports] == before
    assert sinks.read_published(spark, scratch, "deposit_csv_ingest").count() == len(cases.EDGE_LINES) - 1
