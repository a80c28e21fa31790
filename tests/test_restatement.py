"""New extracts restate exactly the partner-months that billing everything would."""

import pytest

from termbill import schema
from termbill.operators import cleaning
from termbill.plans import queries, restatement
from termbill.sources import sinks, tables
from termbill.streaming import live_summary
from tests.cases import card
from tests.helpers import rows

CUT = "2025-12-01 00:00:00"


def test_portions_in_any_order_end_in_the_same_figures(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(restatement, "LEDGER_EVERY", 2)
    folder = f"{data_dir}/odd"
    records, rates = tables.read_deposit_records(spark, folder), tables.read_rate_cards(spark, folder)
    want = rows(queries.partner_month_summary(spark, folder))
    portions = records.randomSplit([0.3, 0.3, 0.2, 0.2], seed=3)
    for portion in reversed(portions):
        restatement.take_extract(spark, portion, rates, scratch)
    assert rows(restatement.current_summary(spark, scratch)) == want
    assert sinks.current_run(spark, scratch, "deposit_ledger") is not None
    again = restatement.take_extract(spark, portions[1], rates, scratch)
    assert again.count() == 0 and rows(restatement.current_summary(spark, scratch)) == want
    assert sinks.read_published(spark, scratch, "restated_lines").count() == 0
    ids = cleaning.keep_first(restatement.known_deposits(spark, scratch)).count()
    assert ids == cleaning.keep_first(records).count()


def test_a_failed_extract_can_run_again(spark, data_dir, scratch, monkeypatch):
    folder = f"{data_dir}/odd"
    records, rates = tables.read_deposit_records(spark, folder), tables.read_rate_cards(spark, folder)

    def lost(*_):
        raise OSError("lost the store")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(sinks, "commit_reports", lost)
        restatement.take_extract(spark, records, rates, scratch)
    assert restatement.current_summary(spark, scratch).count() == 0
    restatement.take_extract(spark, records, rates, scratch)
    assert rows(restatement.current_summary(spark, scratch)) == rows(queries.partner_month_summary(spark, folder))


def test_an_empty_extract(spark, scratch):
    nothing = spark.createDataFrame([], schema.DEPOSIT_RECORDS)
    assert restatement.take_extract(spark, nothing, card(spark), scratch).count() == 0


def test_the_live_summary_corrects_itself(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    records, rates = tables.read_deposit_records(spark, folder), tables.read_rate_cards(spark, folder)
    # The later half of the file comes first.
    middle = records.approxQuantile("record_seq", [0.5], 0.0)[0]
    for wave, part in enumerate((records.where(records["record_seq"] > middle), records.where(records["record_seq"] <= middle))):
        part.write.parquet(f"{scratch}/landing/wave_{wave}")
        live_summary.start_live_summary(
            spark, f"{scratch}/landing/wave_*", rates, f"{scratch}/out", f"{scratch}/ck", available_now=True
        ).awaitTermination()
    assert rows(restatement.current_summary(spark, f"{scratch}/out")) == rows(queries.partner_month_summary(spark, folder))


def test_figures_are_added_up_before_the_split(spark, scratch):
    deposits = restatement.signed_deposits(spark.createDataFrame([], restatement.CHANGES))
    plan = restatement.restated(restatement._figures(spark, scratch), deposits)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Generate explode", 1)[1]


def test_changes_are_read_once(spark):
    deposits = restatement.signed_deposits(spark.createDataFrame([], restatement.CHANGES))
    assert "Union" not in deposits._jdf.queryExecution().analyzed().toString()
