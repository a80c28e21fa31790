"""The monthly billing job, assembled once from the operators.

:class:`BillingRun` holds the inputs of one run and builds every intermediate
table and report lazily, each exactly once, so that reports sharing a step
share its plan. The publishing jobs (:func:`publish_billing_run` and
:func:`monthly_billing_from_csv`) stage the rated deposits as a table in the
run's folder, which cuts the lineage: every report is then computed from that
table, and a lost executor costs a re-read rather than a re-run of the
deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from termbill.operators import audit, cleaning, invoices, periods, rates, reconcile, reports
from termbill.sources import csv_lines, sinks
from termbill.sources.tables import validate_partner_statement, validate_rate_card


class BillingRun:
    """One billing run over a deposit extract, a rate card and partner statements.

    ``raw`` holds one row per extract line with the deposit columns; ``order``
    names the columns giving file order, which decides the first row of a
    repeated id. The rate card and statement are validated on first use.
    """

    def __init__(
        self,
        raw: DataFrame,
        card: DataFrame,
        statement: DataFrame | None = None,
        order: Sequence[str] = ("record_seq",),
        repaired: DataFrame | None = None,
    ) -> None:
        self.raw = raw
        self._card = card
        self._statement = statement
        self.order = tuple(order)
        self._repaired = repaired

    # inputs -----------------------------------------------------------------

    @cached_property
    def card(self) -> DataFrame:
        return validate_rate_card(self._card)

    @cached_property
    def statement(self) -> DataFrame:
        if self._statement is None:
            raise ValueError("this run has no partner statement")
        return validate_partner_statement(self._statement)

    # cleaning ---------------------------------------------------------------

    @cached_property
    def kept(self) -> DataFrame:
        return cleaning.keep_first(self.raw, self.order)

    @cached_property
    def repaired(self) -> DataFrame:
        if self._repaired is not None:
            return self._repaired
        return cleaning.repaired_deposits(self.raw, self.order)

    @cached_property
    def valid(self) -> DataFrame:
        return cleaning.valid_windows(self.repaired)

    @cached_property
    def dropped(self) -> DataFrame:
        return cleaning.dropped_deposits(self.repaired)

    # rating and accrual -----------------------------------------------------

    @cached_property
    def rated(self) -> DataFrame:
        return rates.with_billing_rate(self.valid, self.card)

    @cached_property
    def detail(self) -> DataFrame:
        return periods.billing_detail(self.rated)

    # reports ----------------------------------------------------------------

    @cached_property
    def summary(self) -> DataFrame:
        return reports.partner_month_summary(self.rated)

    @cached_property
    def totals(self) -> DataFrame:
        return reports.partner_totals(self.summary)

    @cached_property
    def billable(self) -> DataFrame:
        return reports.billable_summary(self.summary, self.card)

    @cached_property
    def combined(self) -> DataFrame:
        return reports.combined_summary(self.billable)

    @cached_property
    def working_sheet(self) -> DataFrame:
        return audit.working_sheet(self.rated)

    @cached_property
    def load_audit(self) -> DataFrame:
        return audit.load_audit(self.raw, self.repaired)

    @cached_property
    def reconciliation(self) -> DataFrame:
        grid = reconcile.reconciliation_grid(self.statement)
        matched = reconcile.reconciliation_lookup(grid, self.statement, self.summary)
        return reconcile.reconciliation_variance(matched)

    def report_bundle(self) -> dict[str, DataFrame]:
        """The seven published reports of a run, by dataset name."""
        return {
            "combined_summary": self.combined,
            "all_partners_summary": reports.sort_summary(self.summary),
            "grand_totals": reports.sort_partner_totals(self.totals),
            "reconciliation": self.reconciliation,
            "rate_reference": rates.rate_reference(self.card),
            "working_sheet": self.working_sheet,
            "detail": self.detail,
        }


def stage_repaired(spark: SparkSession, run: BillingRun, root: str, run_id: str) -> BillingRun:
    """Write the run's repaired deposits and its partner-month summary to its
    folder and continue from those tables, so that deposits are deduplicated once
    and added up once."""

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(sinks.write_report(df, root, run_id, name))

    staged = BillingRun(run.raw, run.card, run._statement, run.order, repaired=stored(run.repaired, "_repaired_deposits"))
    staged.card = run.card
    staged.summary = stored(staged.summary, "_partner_month_summary")
    return staged


def publish_report_bundle(spark: SparkSession, run: BillingRun, root: str, run_id: str) -> dict[str, int]:
    """Publish the seven reports of a run; returns the rows written of each."""
    return sinks.publish_reports(spark, run.report_bundle(), root, run_id)


def publish_partner_reports(spark: SparkSession, run: BillingRun, root: str, run_id: str) -> DataFrame:
    """Publish one summary part per rated partner with rows, split by the full
    partner name, and return the rows written (the billable summary)."""
    sinks.publish_reports(
        spark, {"partner_reports": run.billable}, root, run_id, {"partner_reports": ["partner"]}
    )
    return sinks.read_run_report(
        spark, root, run_id, "partner_reports", _partitioned_schema(run.billable, "partner")
    ).select(*reports.SUMMARY_COLUMNS)


def publish_partner_invoices(spark: SparkSession, run: BillingRun, root: str, run_id: str) -> DataFrame:
    """Publish the billed lines with their invoice month and the invoices added up
    from them, one part per partner; returns the invoices as written."""
    lines = invoices.invoice_lines(run.repaired, run.card)
    counts = sinks.write_reports(spark, {"partner_invoice_lines": lines}, root, run_id)
    stored = sinks.read_run_report(spark, root, run_id, "partner_invoice_lines", lines.schema)
    bills = invoices.partner_invoices(stored)
    counts |= sinks.write_reports(spark, {"partner_invoices": bills}, root, run_id, {"partner_invoices": ["partner"]})
    sinks.commit_reports(spark, root, run_id, counts)
    return sinks.read_run_report(
        spark, root, run_id, "partner_invoices", _partitioned_schema(bills, "partner")
    ).select(*bills.columns)


def _partitioned_schema(df: DataFrame, column: str) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name != column] + [df.schema[column]]
    return T.StructType(fields)


def publish_billing_run(
    spark: SparkSession,
    run: BillingRun,
    root: str | None = None,
    run_id: str | None = None,
    written: dict[str, int] | None = None,
) -> DataFrame:
    """Run every step and publish every output of a billing run.

    Writes the seven-report bundle, one summary per rated partner, the load
    audit and the dropped deposits under a new run id, commits them together so
    that they replace the outputs of earlier runs, and returns the partner-month
    summary as published. Reports already ``written`` under ``run_id`` (with their
    row counts) are committed with them.
    """
    root = root or sinks.output_root(spark)
    run_id = run_id or sinks.new_run_id()
    staged = stage_repaired(spark, run, root, run_id)
    outputs = {"load_audit": staged.load_audit, "dropped_deposits": staged.dropped} | staged.report_bundle()
    counts = sinks.write_reports(spark, outputs, root, run_id)
    counts |= sinks.write_reports(
        spark, {"partner_reports": staged.billable}, root, run_id, {"partner_reports": ["partner"]}
    )
    sinks.commit_reports(spark, root, run_id, counts | (written or {}))
    return sinks.read_run_report(
        spark, root, run_id, "all_partners_summary"
    ).select(*reports.SUMMARY_COLUMNS)


def write_csv_ingest(
    spark: SparkSession, lines: DataFrame, root: str, run_id: str
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Turn raw CSV export lines into typed deposits, quarantined lines and a
    per-file audit, and write them as reports of a run that is yet to be committed.
    Returns them as read back, and their row counts."""
    typed = csv_lines.typed_lines(lines)
    staged_path = sinks.write_report(typed, root, run_id, "_typed_lines")
    staged = spark.read.schema(typed.schema).parquet(staged_path)
    outputs = {
        "deposit_csv_ingest": csv_lines.ingested(staged),
        "deposit_csv_quarantine": csv_lines.quarantined(staged),
        "csv_file_audit": csv_lines.csv_file_audit(lines, staged),
    }
    counts = sinks.write_reports(spark, outputs, root, run_id)
    return {name: sinks.read_run_report(spark, root, run_id, name, df.schema) for name, df in outputs.items()}, counts


def ingest_csv_exports(
    spark: SparkSession, lines: DataFrame, root: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest raw CSV export lines as one committed run, and return its reports
    (typed, quarantine, file audit)."""
    root, run_id = root or sinks.output_root(spark), sinks.new_run_id()
    stored, counts = write_csv_ingest(spark, lines, root, run_id)
    sinks.commit_reports(spark, root, run_id, counts)
    return tuple(stored.values())


def monthly_billing_from_csv(
    spark: SparkSession,
    lines: DataFrame,
    card: DataFrame,
    statement: DataFrame,
    root: str | None = None,
) -> DataFrame:
    """The whole monthly billing job from raw CSV exports.

    Malformed lines are quarantined; the typed deposits are deduplicated in
    file order (file name, then line number) and billed like the typed
    extract. The ingest and every report are published in one commit, so readers
    never see new deposits beside old reports. Returns the partner-month summary.
    """
    root = root or sinks.output_root(spark)
    run_id = sinks.new_run_id()
    stored, counts = write_csv_ingest(spark, lines, root, run_id)
    run = BillingRun(stored["deposit_csv_ingest"], card, statement, order=("file_name", "line_no"))
    return publish_billing_run(spark, run, root, run_id, counts)


__all__ = [
    "BillingRun",
    "ingest_csv_exports",
    "monthly_billing_from_csv",
    "publish_billing_run",
    "publish_partner_invoices",
    "publish_partner_reports",
    "publish_report_bundle",
    "stage_repaired",
    "write_csv_ingest",
]
