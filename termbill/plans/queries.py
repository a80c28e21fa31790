"""Every report and step of the billing job as a function of a table folder.

Each function takes a Spark session and the folder holding the input tables
(``deposit_records``, ``deposit_csv_lines``, ``rate_cards``,
``partner_statements`` as ``<folder>/<name>.parquet``) and returns a
DataFrame. Functions that publish outputs write them under the session's
output root (see :mod:`termbill.sources.sinks`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termbill.functions import tenure
from termbill.operators import audit, balances, cleaning, deposit_sizes, double_entries as entries, fee_checks, periods, rates, reconcile, reports, rollovers
from termbill.plans import restatement, run_difference
from termbill.plans import run as runs
from termbill.sources import csv_lines, sinks, tables


def billing_run(spark: SparkSession, folder: str) -> runs.BillingRun:
    """A billing run over the typed deposit extract of ``folder``."""
    return runs.BillingRun(
        tables.read_deposit_records(spark, folder),
        tables.read_rate_cards(spark, folder),
        tables.read_partner_statements(spark, folder),
    )


# inputs -----------------------------------------------------------------------


def rate_card(spark: SparkSession, folder: str) -> DataFrame:
    """The validated rate card; a repeated (partner, tenure) fails the job."""
    return billing_run(spark, folder).card


def partner_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The validated partner statement; a repeated (partner, month) or a bad
    month label fails the job."""
    return billing_run(spark, folder).statement


def rate_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Every card row as a percentage with a tenure label and provenance."""
    return rates.rate_reference(billing_run(spark, folder).card)


def rated_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct card partners with whether they have a flat rate and how many tiers."""
    return rates.rated_partners(billing_run(spark, folder).card)


def partner_slug(spark: SparkSession, folder: str) -> DataFrame:
    """A short report label for each card partner."""
    return reports.partner_slugs(billing_run(spark, folder).card)


# cleaning ---------------------------------------------------------------------


def fill_missing_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row with a missing tenure replaced by 0 months."""
    raw = tables.read_deposit_records(spark, folder)
    return cleaning.fill_missing_tenure(raw).select("record_seq", "transaction_id", "investment_period")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first extract row of each deposit id, in file order."""
    return billing_run(spark, folder).kept


def dedup_discards(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows removed by deduplication, with the row kept in their place."""
    return cleaning.dedup_discards(tables.read_deposit_records(spark, folder))


def flag_bad_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """Kept deposits flagged when their maturity is missing or before creation."""
    kept = billing_run(spark, folder).kept
    return cleaning.flag_bad_maturity(kept).select("transaction_id", "bad_maturity")


def repair_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """Kept deposits with flagged maturities replaced by the last update time."""
    return billing_run(spark, folder).repaired.select(
        "transaction_id", "created_at_ist", "maturity_at_ist", "used_fallback"
    )


def filter_valid_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated deposits whose repaired billing window is usable."""
    return billing_run(spark, folder).valid


def dropped_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated deposits left out of billing, with the reason."""
    return billing_run(spark, folder).dropped


def mark_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each valid deposit's maturity was replaced by its update time."""
    return cleaning.mark_fallback(billing_run(spark, folder).valid)


# rating -----------------------------------------------------------------------


def tenure_round(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid deposit's tenure rounded to whole months, ties to even."""
    return rates.tenure_months(billing_run(spark, folder).valid)


def rate_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid deposit's flat partner rate, or null."""
    run = billing_run(spark, folder)
    return rates.rate_flat(run.valid, run.card)


def rate_exact_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid deposit's tier rate at exactly its rounded tenure, or null."""
    run = billing_run(spark, folder)
    return rates.rate_exact_tenure(run.valid, run.card)


def rate_nearest_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest tenure tier of each valid deposit of a tiered partner."""
    run = billing_run(spark, folder)
    return rates.rate_nearest_tenure(run.valid, run.card)


def rate_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid deposit's billing rate: flat, else nearest tier, else 0."""
    run = billing_run(spark, folder)
    return rates.rate_resolve(run.valid, run.card)


# calendar and accrual ---------------------------------------------------------


def billing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid deposit's window ends as calendar dates."""
    return periods.billing_dates(billing_run(spark, folder).valid)


def _deposit_months(spark: SparkSession, folder: str) -> DataFrame:
    return periods.explode_months(periods.billing_dates(billing_run(spark, folder).valid))


def explode_months(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid deposit's window split into the calendar months it touches."""
    return _deposit_months(spark, folder).select("transaction_id", "month_start")


def month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First day, last day and next month's first day of every billed month."""
    return periods.month_bounds(_deposit_months(spark, folder))


def overlap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days each valid deposit is active in each month it touches."""
    return periods.with_active_days(_deposit_months(spark, folder)).select(
        "transaction_id", "month_start", "active_days"
    )


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month number and YYYY-MM label of each deposit month."""
    return periods.with_month_label(_deposit_months(spark, folder)).select(
        "transaction_id", "month_start", "year", "month", "month_label"
    )


def accrual_act365(spark: SparkSession, folder: str) -> DataFrame:
    """Each deposit month's Actual/365 fee, exact to four decimals."""
    return billing_run(spark, folder).detail.select("transaction_id", "month_label", "billing_amount")


def elapsed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Whole 24-hour periods from creation to repaired maturity per valid deposit."""
    return audit.elapsed_days(billing_run(spark, folder).valid)


def billing_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One billed line per valid deposit and calendar month."""
    return billing_run(spark, folder).detail


# partner reports --------------------------------------------------------------


def partner_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's deposits, principal, active days and fees per month."""
    return billing_run(spark, folder).summary


def partner_month_status_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's monthly billing split by deposit status."""
    return reports.partner_month_status_split(billing_run(spark, folder).detail)


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner-month fee before and after rounding to two decimals."""
    return reports.round_money_report(billing_run(spark, folder).detail)


def partner_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's billing over all months from its rounded monthly figures."""
    return billing_run(spark, folder).totals


def sort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The partner-month summary numbered by partner, then month."""
    return reports.sort_summary(billing_run(spark, folder).summary)


def sort_partner_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Partners numbered by total billing, highest first."""
    return reports.sort_partner_totals(billing_run(spark, folder).totals)


def billable_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows of partners on the rate card."""
    return billing_run(spark, folder).billable


def pivot_month_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Rated partners' monthly billing as a month by partner matrix."""
    return reports.pivot_month_partner(billing_run(spark, folder).billable)


def combined_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The month by partner matrix with a grand total per month."""
    return billing_run(spark, folder).combined


def partner_slice(spark: SparkSession, folder: str, partner: str | None = None) -> DataFrame:
    """One partner's monthly summary without the partner column.

    Without ``partner``, the first card partner in code point order is shown.
    """
    run = billing_run(spark, folder)
    if partner is None:
        first = run.card.agg(F.min("partner").alias("partner")).first()
        partner = first["partner"] if first else ""
    return reports.partner_slice(run.summary, partner)


def deposit_book_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's deposit principal rolled forward month by month."""
    return balances.deposit_book_movement(billing_run(spark, folder).valid)


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Partners' monthly fees from deposits' first rows against their last rows."""
    run = billing_run(spark, folder)
    corrected = runs.BillingRun(run.raw, run.card, repaired=cleaning.repaired_deposits(run.raw, keep=cleaning.keep_last))
    return fee_checks.correction_impact(run.summary, corrected.summary)


def billing_restatement(spark: SparkSession, folder: str, cut_off: str = "2025-12-01 00:00:00") -> DataFrame:
    """Partner-months restated by the records exported from ``cut_off`` on, after those
    exported before were billed. Both extracts are taken into new figures."""
    raw, card = tables.read_deposit_records(spark, folder), tables.read_rate_cards(spark, folder)
    root = f"{sinks.output_root(spark)}/restatement-{sinks.new_run_id()}"
    late = F.coalesce(F.col("exported_at") >= F.lit(cut_off).cast("timestamp_ntz"), F.lit(False))
    restatement.take_extract(spark, raw.where(~late), card, root)
    return restatement.take_extract(spark, raw.where(late), card, root)


def billing_run_difference(spark: SparkSession, folder: str, cut_off: str = "2025-12-01 00:00:00") -> DataFrame:
    """Billed lines that differ between a run over the records exported before ``cut_off``
    and a run over all. Both runs' lines are published first."""
    raw, card = tables.read_deposit_records(spark, folder), tables.read_rate_cards(spark, folder)
    root, keys = sinks.output_root(spark), ["transaction_id", "month_label"]
    ids = []
    for extract in (raw.where(F.col("exported_at") < F.lit(cut_off).cast("timestamp_ntz")), raw):
        ids.append(sinks.new_run_id())
        # Deposits are dealt out, not their many lines.
        deposits = run_difference.in_ranges(cleaning.repaired_deposits(extract), keys[0])
        lines = runs.BillingRun(extract, card, repaired=deposits).detail
        run_difference.write_comparable(lines, keys, "year", root, ids[-1], "billed_lines")
    found = run_difference.changed_rows(spark, lines.schema, keys, "year", root, "billed_lines", *ids)
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return found.select(
        *keys,
        F.when(F.col("after").isNull(), F.col("before.partner")).otherwise(F.col("after.partner")).alias("partner"),
        change.alias("change"),
        F.col("before.billing_amount").alias("billing_before"),
        F.col("after.billing_amount").alias("billing_after"),
    )


def double_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits that look entered twice under different ids, with their fees."""
    run = billing_run(spark, folder)
    return entries.double_entries(run.repaired, run.card)


def deposit_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of deposit sizes by partner and month, quarter and year, merged from
    monthly sketches that are published for later reports."""
    root, run_id = sinks.output_root(spark), sinks.new_run_id()
    sketches = deposit_sizes.size_sketches(billing_run(spark, folder).valid)
    sinks.publish_reports(spark, {"deposit_size_sketches": sketches}, root, run_id)
    stored = sinks.read_run_report(spark, root, run_id, "deposit_size_sketches", sketches.schema)
    return deposit_sizes.size_percentiles(stored)


def deposit_rollovers(spark: SparkSession, folder: str) -> DataFrame:
    """Matured deposits with the customer's next new deposit, each used once."""
    return rollovers.deposit_rollovers(billing_run(spark, folder).repaired)


def maturity_tenure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits whose billed period disagrees with their tenure, and what that costs."""
    return fee_checks.maturity_tenure_audit(billing_run(spark, folder).rated)


def partner_peak_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """The highest principal each partner held on one day, and when."""
    return balances.peak_exposure(billing_run(spark, folder).valid)


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of each partner per month and over twelve months."""
    return balances.rolling_active_customers(billing_run(spark, folder).repaired.where(cleaning.window_usable()))


def customer_holding_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The unbroken periods in which each customer held at least one deposit."""
    return balances.holding_periods(billing_run(spark, folder).repaired.where(cleaning.window_usable()))


def misnamed_partner_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fees lost to partner names that are misspelt in case or white space."""
    run = billing_run(spark, folder)
    return fee_checks.misnamed_partner_fees(run.valid, run.card)


# audit ------------------------------------------------------------------------


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the run read, removed, repaired, kept and produced, in one row."""
    return billing_run(spark, folder).load_audit


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid deposits per status, most frequent first."""
    return audit.status_counts(billing_run(spark, folder).valid)


def partner_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid deposits per partner, most frequent first."""
    return audit.partner_counts(billing_run(spark, folder).valid)


def deposit_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid deposit's audit attributes with rate, fallback and elapsed days."""
    return audit.deposit_attributes(billing_run(spark, folder).rated)


def deposit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each deposit's billed days and fees over its whole life."""
    return audit.deposit_totals(billing_run(spark, folder).detail)


def month_axis(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct billed months in ascending order."""
    return audit.month_axis(billing_run(spark, folder).detail)


def pivot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Active days per deposit and calendar year, a column per month, zero-filled."""
    return audit.pivot_days(billing_run(spark, folder).rated)


def pivot_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Fees per deposit and calendar year, a column per month, zero-filled."""
    return audit.pivot_billing(billing_run(spark, folder).rated)


def working_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The per-deposit audit sheet."""
    return billing_run(spark, folder).working_sheet


def working_sheet_window(
    spark: SparkSession, folder: str, first: str = "2025-07", last: str = "2025-12"
) -> DataFrame:
    """The per-deposit audit sheet with columns for a range of months."""
    return audit.working_sheet_window(billing_run(spark, folder).rated, audit.month_range(first, last))


# reconciliation ---------------------------------------------------------------


def reconciliation_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Statement partners crossed with statement months."""
    return reconcile.reconciliation_grid(billing_run(spark, folder).statement)


def reconciliation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid cell with the partner's reported figures and ours."""
    run = billing_run(spark, folder)
    grid = reconcile.reconciliation_grid(run.statement)
    return reconcile.reconciliation_lookup(grid, run.statement, run.summary)


def reconciliation_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Our billing against partner statements: differences, gap and note."""
    return billing_run(spark, folder).reconciliation


def reconciliation_without_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Our billing of deposits that were not withdrawn against partner statements.

    Partners leave withdrawn deposits out of their figures, while the billing
    run bills them through maturity; this view takes them out of our side so
    the remaining gap is not explained by withdrawals.
    """
    run = billing_run(spark, folder)
    summary = reports.partner_month_summary(reconcile.without_withdrawals(run.rated))
    grid = reconcile.reconciliation_grid(run.statement)
    matched = reconcile.reconciliation_lookup(grid, run.statement, summary)
    return reconcile.reconciliation_variance(matched, reconcile.WITHOUT_WITHDRAWALS_NOTE)


def reconciliation_gap_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of deposits that would best explain why we bill more than a statement says."""
    run = billing_run(spark, folder)
    deposits = run.repaired.where(cleaning.window_usable()).withColumn("tenure_months", tenure.tenure_round(F.col("investment_period")))
    return reconcile.gap_drivers(run.reconciliation, periods.billed_lines(rates.with_billing_rate(deposits, run.card)))


def reconciliation_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The short reconciliation view."""
    return reconcile.reconciliation_digest(billing_run(spark, folder).reconciliation)


# CSV exports ------------------------------------------------------------------


def scan_deposits_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV data lines bound to columns by their file's header, as text."""
    return csv_lines.scan_deposits_csv(tables.read_csv_lines(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The three time fields of each CSV data line, parsed and checked."""
    return csv_lines.parse_timestamps(csv_lines.scan_deposits_csv(tables.read_csv_lines(spark, folder)))


def deposit_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed deposits from the CSV exports, written with their quarantine and
    file audit; returns the typed rows as written."""
    typed, _, _ = runs.ingest_csv_exports(spark, tables.read_csv_lines(spark, folder))
    return typed


def deposit_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines that cannot be read as deposits, with the reason."""
    return csv_lines.quarantined(csv_lines.typed_lines(tables.read_csv_lines(spark, folder)))


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every export file accounted for; written with the ingest."""
    _, _, audit_rows = runs.ingest_csv_exports(spark, tables.read_csv_lines(spark, folder))
    return audit_rows


# whole jobs -------------------------------------------------------------------


def report_bundle_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven reports of a run; returns each report's row count."""
    run = billing_run(spark, folder)
    root, run_id = sinks.output_root(spark), sinks.new_run_id()
    staged = runs.stage_repaired(spark, run, root, run_id)
    counts = runs.publish_report_bundle(spark, staged, root, run_id)
    return sinks.counts_frame(spark, counts)


def partner_reports_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one summary per rated partner with rows; returns the rows written."""
    run = billing_run(spark, folder)
    root, run_id = sinks.output_root(spark), sinks.new_run_id()
    return runs.publish_partner_reports(spark, run, root, run_id)


def partner_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Publish monthly partner invoices, with late deposits in arrears."""
    run = billing_run(spark, folder)
    return runs.publish_partner_invoices(spark, run, sinks.output_root(spark), sinks.new_run_id())


def monthly_billing_records(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly billing job from the typed extract, publishing every report."""
    return runs.publish_billing_run(spark, billing_run(spark, folder))


def monthly_billing_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly billing job from raw CSV exports."""
    return runs.monthly_billing_from_csv(
        spark,
        tables.read_csv_lines(spark, folder),
        tables.read_rate_cards(spark, folder),
        tables.read_partner_statements(spark, folder),
    )
