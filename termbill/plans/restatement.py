"""Keep the partner-month fees current as new extracts arrive.

A deposit is billed from the lowest position (``record_seq``) seen so far, so a new
extract can add deposits and replace the row an earlier one was billed from. Only such
deposits are billed again: the lines of the row billed before are withdrawn (``sign``
-1), those of the new row are added (``sign`` 1), and the stored figures change by the
sums of these lines. All other deposits are left as they are.

Each extract publishes, in one commit under ``root``:

* ``deposit_changes``: the deposits billed anew, each with the row billed ``before``,
* ``restated_lines``: the billed lines withdrawn and added,
* ``restated_summary``: the partner-month figures, with unrounded sums,
* ``restatements``: the partner-months whose figures changed,
* ``deposit_ledger``, every ``LEDGER_EVERY`` extracts: every deposit as billed now, so
  that later extracts need not look through all earlier changes.

Figures are the same however rows are split into extracts and in whatever order they
come. An extract that is taken in again changes nothing, so a job that failed half way
can simply be run again. A deposit keeps the rate it was billed at until it is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termbill import schema
from termbill.functions import dates
from termbill.functions.money import round_money, sum_or_zero
from termbill.functions.tables import rows_of
from termbill.operators import cleaning, periods, rates
from termbill.operators.reports import SUMMARY_COLUMNS
from termbill.sources import sinks
from termbill.sources.tables import bounded_broadcast, validate_rate_card

LEDGER_EVERY = 50
#: Extracts of at most this many deposits are looked up in the ledger by a broadcast.
MAX_BROADCAST_DEPOSITS = 1_000_000

_FIELDS = {f.name: f for f in schema.DEPOSIT_RECORDS.fields}
DEPOSIT = T.StructType(
    [_FIELDS[c] for c in (cleaning.ID, "record_seq", "partner", "created_at_ist", "maturity_at_ist", "amount")]
    + [T.StructField("billing_rate", schema.RATE)]
)
CHANGES = T.StructType([*DEPOSIT.fields, T.StructField("before", DEPOSIT)])
_SUMS = {"line_count": "bigint", "fd_count": "bigint", "total_amount": "decimal(28,2)", "total_active_days": "bigint", "exact_billing": "decimal(28,4)"}
_KEYS = ["partner", "month_label"]


def known_deposits(spark: SparkSession, root: str) -> DataFrame:
    """The deposits billed so far; one may have several rows, of which the lowest counts."""
    columns = DEPOSIT.fieldNames()
    ledger = sinks.current_run(spark, root, "deposit_ledger")
    later = [r for r in sinks.committed_runs(spark, root, "deposit_changes") if ledger is None or r > ledger]
    paths = [sinks.run_path(root, r, "deposit_changes") for r in later] + ([sinks.run_path(root, ledger, "deposit_ledger")] if ledger else [])
    return spark.read.schema(DEPOSIT).parquet(*paths).select(*columns) if paths else spark.createDataFrame([], DEPOSIT)


def changed_deposits(extract: DataFrame, known: DataFrame) -> DataFrame:
    """The extract's deposits that are new or come before the row billed so far.

    ``extract`` holds one row for each deposit id."""
    ids = bounded_broadcast(extract.select(F.col(cleaning.ID).alias("_id")), MAX_BROADCAST_DEPOSITS)
    same = known.join(ids, known[cleaning.ID].eqNullSafe(ids["_id"]), "left_semi")
    billed = cleaning.keep_first(same).select(F.col(cleaning.ID).alias("_id"), F.struct(*DEPOSIT.fieldNames()).alias("before"))
    both = extract.join(billed, extract[cleaning.ID].eqNullSafe(billed["_id"]), "left").drop("_id")
    return both.where(F.col("before").isNull() | (F.col("record_seq") < F.col("before.record_seq")))


def signed_deposits(changes: DataFrame) -> DataFrame:
    """The deposits that can be billed of those that changes bring in (``sign`` 1) and of
    those they replace (``sign`` -1)."""
    columns = DEPOSIT.fieldNames()
    brought, replaced = [F.col(c) for c in columns], [F.col("before")[c] for c in columns]
    both = changes.select(F.inline(rows_of([*columns, "sign"], [*brought, F.lit(1)], [*replaced, F.lit(-1)])))
    # A deposit that replaces none has no window there.
    return both.where(cleaning.window_usable())


def signed_lines(deposits: DataFrame) -> DataFrame:
    """The billed lines that signed deposits withdraw and add."""
    columns = [*_KEYS, cleaning.ID, "amount", "billing_rate", "active_days", "billing_amount", "sign"]
    return periods.billed_lines(deposits).select(*columns)


def restated(figures: DataFrame, deposits: DataFrame) -> DataFrame:
    """The figures after adding signed deposits; partner-months without lines disappear."""
    change = periods.month_sums(deposits.where("partner is not null"), F.col("sign"))
    change = change.withColumn("month_label", dates.month_label(F.col("month_start")))
    both = figures.select(*_KEYS, *_SUMS).union(change.select(*_KEYS, *[F.col(c).cast(kind) for c, kind in _SUMS.items()]))
    sums = both.groupBy(*_KEYS).agg(*[sum_or_zero(F.col(c), kind).alias(c) for c, kind in _SUMS.items()])
    return sums.where("line_count > 0").withColumn("total_billing", round_money(F.col("exact_billing")))


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Partner-months whose deposits or fees differ; one that is missing counts as 0."""

    def side(figures: DataFrame, name: str) -> DataFrame:
        return figures.select(*_KEYS, F.col("fd_count").alias(f"{name}_fd_count"), F.col("total_billing").alias(f"{name}_billing"), F.lit(True).alias(name))

    both = side(before, "previous").join(side(after, "restated"), _KEYS, "full")
    zero = lambda column, kind: F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)
    one_side = F.col("previous").isNull() | F.col("restated").isNull()
    changed = both.where(one_side | (F.col("previous_fd_count") != F.col("restated_fd_count")) | (F.col("previous_billing") != F.col("restated_billing")))
    filled = changed.select(
        *_KEYS, *[zero(f"{s}_fd_count", "bigint") for s in ("previous", "restated")], *[zero(f"{s}_billing", schema.SUM_MONEY) for s in ("previous", "restated")]
    )
    return filled.withColumn("billing_change", (F.col("restated_billing") - F.col("previous_billing")).cast(schema.SUM_MONEY))


def take_extract(spark: SparkSession, extract: DataFrame, card: DataFrame, root: str) -> DataFrame:
    """Take deposit records into the figures under ``root``; returns the partner-months
    that this restates, as published."""
    run_id = sinks.new_run_id()
    first = rates.with_billing_rate(cleaning.repaired_deposits(extract), validate_rate_card(card))
    first = first.select([F.col(f.name).cast(f.dataType) for f in DEPOSIT.fields])
    rows = spark.read.schema(DEPOSIT).parquet(sinks.write_report(first, root, run_id, "_extract_deposits"))
    known, runs = known_deposits(spark, root), sinks.committed_runs(spark, root, "deposit_changes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        counts.update(sinks.write_reports(spark, {name: df}, root, run_id))
        return sinks.read_run_report(spark, root, run_id, name, df.schema)

    counts: dict[str, int] = {}
    changes = stored(changed_deposits(rows, known), "deposit_changes")
    deposits = signed_deposits(changes)
    stored(signed_lines(deposits), "restated_lines")
    before = _figures(spark, root)
    after = stored(restated(before, deposits), "restated_summary")
    result = stored(restatements(before, after), "restatements")
    if len(runs) % LEDGER_EVERY == LEDGER_EVERY - 1:
        stored(cleaning.keep_first(known.union(changes.drop("before"))), "deposit_ledger")
    sinks.commit_reports(spark, root, run_id, counts)
    return result


def _figures(spark: SparkSession, root: str) -> DataFrame:
    columns = f"partner string, month_label string, {', '.join(f'{c} {kind}' for c, kind in _SUMS.items())}, total_billing decimal(28,2)"
    run_id = sinks.current_run(spark, root, "restated_summary")
    return sinks.read_run_report(spark, root, run_id, "restated_summary", columns) if run_id else spark.createDataFrame([], columns)


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """The partner-month summary of all extracts taken in so far."""
    return _figures(spark, root).select(*SUMMARY_COLUMNS)
