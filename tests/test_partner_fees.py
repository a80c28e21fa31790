"""Corrections, misspelt partners and invoices. Partner names are made up."""

import datetime as dt
from decimal import Decimal

from termbill import schema
from termbill.operators import fee_checks
from termbill.plans import queries
from termbill.plans import run as runs
from termbill.sources import sinks
from tests.cases import card


def test_names_alike_but_for_case_and_white_space(spark):
    names = ["flat a", " Flat  A\n", "Flat A", "FlatA", None, "TIERED  E"]
    deposits = spark.createDataFrame([(n,) for n in names], "partner string")
    got = {r["partner"]: r["card_partner"] for r in fee_checks.with_card_partner(deposits, card(spark)).collect()}
    assert got == {"flat a": "Flat A", " Flat  A\n": "Flat A", "TIERED  E": "Tiered E"}


def _deposit(name, seq, exported, amount="36500.00"):
    known = {
        "transaction_id": name, "record_seq": seq, "partner": "Flat A", "amount": Decimal(amount),
        "created_at_ist": dt.datetime(2025, 1, 1), "maturity_at_ist": dt.datetime(2025, 3, 31), "exported_at": exported,
    }
    return tuple(known.get(c) for c in schema.DEPOSIT_RECORDS.fieldNames())


def test_late_deposits_are_billed_in_arrears(spark, scratch):
    early = _deposit("early", 1, dt.datetime(2025, 1, 2))
    late = _deposit("late", 2, dt.datetime(2025, 2, 9))
    later_row = _deposit("early", 3, dt.datetime(2025, 3, 1), "99999.00")

    def publish(*deposits):
        run = runs.BillingRun(spark.createDataFrame(deposits, schema.DEPOSIT_RECORDS), card(spark))
        published = runs.publish_partner_invoices(spark, run, scratch, sinks.new_run_id())
        return {r["invoice_month"]: tuple(r)[2:] for r in published.collect()}

    # 36500 at 0.5 % is 0.50 a day
    january = (1, Decimal("15.50"), Decimal("0.00"), Decimal("15.50"))
    assert publish(early)["2025-01"] == january
    assert publish(early, late, later_row) == {
        "2025-01": january,
        "2025-02": (2, Decimal("28.00"), Decimal("15.50"), Decimal("43.50")),
        "2025-03": (2, Decimal("31.00"), Decimal("0.00"), Decimal("31.00")),
    }
    # the second run replaces what readers see
    assert sinks.read_published(spark, scratch, "partner_invoices").count() == 3
    assert sinks.read_published(spark, scratch, "partner_invoice_lines").count() == 6
