"""Readers and validators for the billing inputs stored as Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. The readers project the
columns the billing job uses with their declared types, so later steps can
rely on them and the scan reads only what is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termbill import schema


class InvalidInputError(ValueError):
    """Raised when a reference table breaks a rule that billing depends on."""


def _typed(df: DataFrame, struct) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the billing inputs."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_deposit_records(spark: SparkSession, folder: str) -> DataFrame:
    """The typed deposit extract, one row per extract line (ids may repeat)."""
    return _typed(read_table(spark, folder, "deposit_records"), schema.DEPOSIT_RECORDS)


def read_rate_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The partner rate card as stored; see :func:`validate_rate_card`."""
    return _typed(read_table(spark, folder, "rate_cards"), schema.RATE_CARDS)


def read_partner_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The partners' own monthly figures; see :func:`validate_partner_statement`."""
    return _typed(read_table(spark, folder, "partner_statements"), schema.PARTNER_STATEMENTS)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deposit CSV exports, one row per text line."""
    return _typed(read_table(spark, folder, "deposit_csv_lines"), schema.CSV_LINES)


def _check(df: DataFrame, keys: list[str], broken: Column):
    """In one job: the first key (in key order) that occurs more than once, and
    the first key of a row for which ``broken`` holds; each is null when none."""
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(broken).alias("_broken")
    )
    key = F.struct(*keys)
    return per_key.agg(
        F.min(F.when(F.col("_n") > 1, key)).alias("repeat"),
        F.min(F.when(F.col("_broken") > 0, key)).alias("broken"),
    ).first()


def validate_rate_card(card: DataFrame) -> DataFrame:
    """Check the rate card and return it unchanged.

    A repeated ``(partner, tenure_months)`` pair (a null tenure counts as one
    value) would multiply every deposit joined to it, so it fails the job, as
    does a null partner or rate.
    """
    broken = F.col("partner").isNull() | F.col("annual_rate").isNull()
    found = _check(card, ["partner", "tenure_months"], broken)
    if found["repeat"] is not None:
        repeat = found["repeat"]
        raise InvalidInputError(
            f"rate card repeats partner {repeat['partner']!r} tenure {repeat['tenure_months']!r}"
        )
    if found["broken"] is not None:
        raise InvalidInputError(f"rate card row without partner or rate: {found['broken']}")
    return card


# A statement month is a real calendar month written as YYYY-MM.
MONTH_LABEL_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def validate_partner_statement(statement: DataFrame) -> DataFrame:
    """Check the partner statement and return it unchanged.

    Each ``(partner, month_label)`` may occur once, and every month label must
    name a real ``YYYY-MM`` month; otherwise the job fails.
    """
    label = F.col("month_label")
    bad_label = label.isNull() | ~label.rlike(MONTH_LABEL_PATTERN)
    found = _check(statement, ["partner", "month_label"], bad_label)
    if found["repeat"] is not None:
        repeat = found["repeat"]
        raise InvalidInputError(
            f"partner statement repeats {repeat['partner']!r} {repeat['month_label']!r}"
        )
    if found["broken"] is not None:
        raise InvalidInputError(
            f"partner statement has a bad month label: {found['broken']['month_label']!r}"
        )
    return statement


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Past the bound the frame is returned as is, so Spark plans a shuffle join
    (with adaptive skew handling) instead of shipping a large table to every
    executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
