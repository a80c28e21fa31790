"""Validation of the reference tables and the CSV field rules."""

from decimal import Decimal

import pytest

from termbill import schema
from termbill.sources import csv_lines, tables
from tests import cases


def test_repeated_rate_card_pair_fails(spark):
    rows = cases.CARD_ROWS + [("Flat A", None, Decimal("0.001000"), "Provided")]
    with pytest.raises(tables.InvalidInputError):
        tables.validate_rate_card(spark.createDataFrame(rows, schema.RATE_CARDS))


def test_repeated_tier_fails(spark):
    rows = cases.CARD_ROWS + [("Tiered E", 12, Decimal("0.001000"), "Provided")]
    with pytest.raises(tables.InvalidInputError):
        tables.validate_rate_card(spark.createDataFrame(rows, schema.RATE_CARDS))


@pytest.mark.parametrize(
    "rows",
    [
        [("P", "2025-07", Decimal("1.00"), 1), ("P", "2025-07", Decimal("2.00"), 2)],
        [("P", "2025-13", Decimal("1.00"), 1)],
        [("P", "July 2025", Decimal("1.00"), 1)],
    ],
)
def test_bad_statement_fails(spark, rows):
    with pytest.raises(tables.InvalidInputError):
        tables.validate_partner_statement(spark.createDataFrame(rows, schema.PARTNER_STATEMENTS))


def test_zero_statement_billing_is_legal(spark):
    rows = [("P", "2025-07", Decimal("0.00"), 3)]
    assert tables.validate_partner_statement(spark.createDataFrame(rows, schema.PARTNER_STATEMENTS)).count() == 1


HEADER_SHUFFLED = (
    "amount,Partner,transaction_id,fd_status,interest_rate,investment_period,"
    "created_at_ist,maturity_at_ist,updated_at_ist,branch_code"
)


def test_fields_bind_by_header_and_reasons(spark):
    lines = cases.lines(
        spark,
        [
            HEADER_SHUFFLED,
            '"1,000.50","Quoted ""Co""",q1,OPEN,7,12,2025-01-15T10:00,2025-02-15,NULL,B1',
            "100.00,P,few,OPEN,7",
            "1,00,000.00,P,split,OPEN,7,12,2025-01-15,2025-02-15,,B1",
            "100.00,P,badtime,OPEN,7,12,2024-02-30 10:00:00,2025-02-15,,B1",
            "100.001,P,badnum,OPEN,7,12,2025-01-15,2025-02-15,,B1",
            "",
            "100.00, P ,spaced,OPEN,N/A,-3,2025-01-15 10:00:00.5,2025-02-15,,B1",
            '100.00,Bare ""Co"",bare,OPEN,7,12,2025-01-15,2025-02-15,,B1',
        ],
    )
    typed = {r["line_no"]: r for r in csv_lines.typed_lines(lines).collect()}
    assert 7 not in typed  # the empty line is neither ingested nor quarantined
    q1 = typed[2]
    assert q1["reason"] == "bad_number"  # '1,000.50' has a group separator
    assert q1["partner"] == 'Quoted "Co"' and q1["updated_at_ist"] is None
    assert typed[3]["reason"] is None and typed[3]["created_at_ist"] is None
    assert typed[4]["reason"] == "too_many_fields"
    assert typed[5]["reason"] == "bad_timestamp"
    assert typed[6]["reason"] == "bad_number"
    spaced = typed[8]
    assert spaced["reason"] is None and spaced["partner"] == " P " and spaced["interest_rate"] is None
    assert spaced["investment_period"] == -3.0 and spaced["maturity_amount"] is None
    # quotes inside a field that does not start with one are kept as written
    assert typed[9]["reason"] is None and typed[9]["partner"] == 'Bare ""Co""'


def test_header_without_required_column_quarantines_its_lines(spark):
    lines = cases.lines(spark, ["transaction_id,Partner,amount", "a,P,1.00"], file_name="broken.csv")
    typed = csv_lines.typed_lines(lines).collect()
    assert [r["reason"] for r in typed] == ["missing_column"]
    audit = csv_lines.csv_file_audit(lines, csv_lines.typed_lines(lines)).first()
    assert audit["missing_columns"] == (
        "created_at_ist,fd_status,interest_rate,investment_period,maturity_at_ist,updated_at_ist"
    )
    assert audit["total_lines"] == 2 and audit["quarantined_lines"] == 1
