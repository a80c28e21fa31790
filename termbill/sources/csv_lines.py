"""Read raw deposit CSV exports stored one text line per row.

Each export file starts with a header naming its columns in its own order.
Lines are bound to columns by that header: the header lines are reduced to
one small row per file (the position of every export column), joined back
to the data lines, and every field is picked by position with built-in
array functions. No line is parsed in Python and no file is gathered into
one task, so a very large file is spread over as many tasks as its lines.

Values are checked before they are typed. A line that cannot be read as a
deposit is set aside in a quarantine with the first reason that applies:
``missing_column`` (its file's header lacks a required column),
``too_many_fields``, ``bad_timestamp`` or ``bad_number``. Empty lines are
neither ingested nor quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill import schema
from termbill.sources.tables import bounded_broadcast

# The eleven export columns, as the header spells them, and the deposit
# column each one fills.
EXPORT_COLUMNS = {
    "transaction_id": "transaction_id",
    "Partner": "partner",
    "fd_status": "fd_status",
    "interest_rate": "interest_rate",
    "investment_period": "investment_period",
    "created_at_ist": "created_at_ist",
    "maturity_at_ist": "maturity_at_ist",
    "updated_at_ist": "updated_at_ist",
    "amount": "amount",
    "maturity_amount": "maturity_amount",
    "interest_payout": "interest_payout",
}

# Columns an export may lack; they are null when absent.
OPTIONAL_COLUMNS = ("maturity_amount", "interest_payout")
REQUIRED_COLUMNS = [c for c in EXPORT_COLUMNS if c not in OPTIONAL_COLUMNS]

# Field texts read as missing values: the default missing-value markers of
# common CSV readers. Case counts and nothing is trimmed.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# One field: a double-quoted text (a doubled quote inside stands for one
# quote, commas are kept) with what follows it up to the comma, or any run of
# characters other than a comma. The possessive repeat takes fields of any length.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]|"")*+"[^,]*|[^,]*)'

# A quoted field: the text inside, and what follows the closing quote.
QUOTED_PATTERN = r'(?s)^"((?:[^"]|"")*+)"(.*)\z'

# A valid time: YYYY-MM-DD, optionally a space or 'T' and HH:MM, HH:MM:SS or
# HH:MM:SS with up to six fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"
# A rate or tenure: optional sign, digits, optional decimal part.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A money amount: the same with at most two decimals.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"

TIME_COLUMNS = ("created_at_ist", "maturity_at_ist", "updated_at_ist")
NUMBER_COLUMNS = ("interest_rate", "investment_period")
MONEY_COLUMNS = ("amount", "maturity_amount")
TEXT_COLUMNS = ("transaction_id", "partner", "fd_status", "interest_payout")

# Header rows (one per file) are broadcast when there are at most this many files.
MAX_BROADCAST_FILES = 200_000

REASON_ORDER = ("missing_column", "too_many_fields", "bad_timestamp", "bad_number")


def _unquote(token: Column) -> Column:
    # Text after the closing quote stays as it is written.
    inside = F.regexp_extract(token, QUOTED_PATTERN, 1)
    inner = F.concat(F.replace(inside, F.lit('""'), F.lit('"')), F.regexp_extract(token, QUOTED_PATTERN, 2))
    return F.when(token.rlike(QUOTED_PATTERN), inner).otherwise(token)


def raw_fields(line: Column) -> Column:
    """The fields of a CSV line as texts, quotes removed, missing markers kept."""
    return F.transform(F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1), _unquote)


def field_values(line: Column) -> Column:
    """The fields of a CSV line, with missing-value markers turned into nulls."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return F.transform(
        raw_fields(line), lambda f: F.when(F.array_contains(tokens, f), F.lit(None)).otherwise(f)
    )


def header_layout(names: Column) -> list[Column]:
    """From a header's names: its width and the position (1-based, 0 when
    absent) of every export column."""
    return [
        F.size(names).alias("header_width"),
        *[
            F.array_position(names, F.lit(name)).cast("int").alias(f"_pos_{target}")
            for name, target in EXPORT_COLUMNS.items()
        ],
    ]


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header line: its names, width and the position
    of every export column."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", raw_fields(F.col("line")).alias("header")
    )
    return header.select("file_name", "header", *header_layout(F.col("header")))


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines that hold data: after the header and not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def bind_fields(laid_out: DataFrame) -> DataFrame:
    """Data lines that carry their file's header layout, with every export
    column picked from the line's fields by position."""
    with_fields = laid_out.withColumn("_fields", field_values(F.col("line")))
    bound = [
        F.when(F.col(f"_pos_{t}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_pos_{t}"))).alias(t)
        for t in EXPORT_COLUMNS.values()
    ]
    missing = F.lit(False)
    for name in REQUIRED_COLUMNS:
        pos = F.col(f"_pos_{EXPORT_COLUMNS[name]}")
        missing = missing | pos.isNull() | (pos == 0)
    return with_fields.select(
        "file_name",
        "line_no",
        "line",
        *bound,
        missing.alias("_missing_column"),
        F.coalesce(F.size("_fields") > F.col("header_width"), F.lit(False)).alias("_too_many_fields"),
    )


def _bound_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-empty data lines with their fields bound by their file's header."""
    joined = data_lines(lines).join(bounded_broadcast(headers, MAX_BROADCAST_FILES), "file_name", "left")
    return bind_fields(joined)


def scan_deposits_csv(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines bound by their file's header, all eleven columns as text.

    Lines of files whose header lacks a required column, lines with more
    fields than their header and empty lines are absent; a line with fewer
    fields gets nulls for the missing trailing ones.
    """
    headers = file_headers(lines) if headers is None else headers
    bound = _bound_lines(lines, headers)
    return bound.where(~F.col("_missing_column") & ~F.col("_too_many_fields")).select(
        "file_name", "line_no", *EXPORT_COLUMNS.values()
    )


def parse_timestamp(text: Column) -> Column:
    """A wall-clock time from text, or null when it is not a real date and time."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _parse_number(text: Column, pattern: str, data_type) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def _bad(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNull()


def parse_timestamps(scanned: DataFrame) -> DataFrame:
    """``file_name, line_no``, the three times parsed and ``bad_timestamp``."""
    parsed = {c: parse_timestamp(F.col(c)) for c in TIME_COLUMNS}
    bad = F.lit(False)
    for c in TIME_COLUMNS:
        bad = bad | _bad(F.col(c), parsed[c])
    return scanned.select(
        "file_name", "line_no", *[parsed[c].alias(c) for c in TIME_COLUMNS], bad.alias("bad_timestamp")
    )


def _typed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return type_values(_bound_lines(lines, headers))


def type_values(bound: DataFrame) -> DataFrame:
    """Bound lines with typed values and the first ``reason`` that makes a
    line unreadable (null for a readable deposit)."""
    times = {c: parse_timestamp(F.col(c)) for c in TIME_COLUMNS}
    numbers = {c: _parse_number(F.col(c), NUMBER_PATTERN, "double") for c in NUMBER_COLUMNS}
    money = {c: _parse_number(F.col(c), MONEY_PATTERN, schema.MONEY) for c in MONEY_COLUMNS}
    bad_time = F.lit(False)
    for c, v in times.items():
        bad_time = bad_time | _bad(F.col(c), v)
    bad_number = F.lit(False)
    for c, v in {**numbers, **money}.items():
        bad_number = bad_number | _bad(F.col(c), v)
    reason = (
        F.when(F.col("_missing_column"), F.lit("missing_column"))
        .when(F.col("_too_many_fields"), F.lit("too_many_fields"))
        .when(bad_time, F.lit("bad_timestamp"))
        .when(bad_number, F.lit("bad_number"))
    )
    values = {**times, **numbers, **money}
    return bound.select(
        "file_name",
        "line_no",
        "line",
        *[
            (values[f.name] if f.name in values else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.CSV_DEPOSITS.fields
            if f.name not in ("file_name", "line_no")
        ],
        reason.alias("reason"),
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its typed values and a ``reason`` that
    is null when the line is a readable deposit."""
    return _typed_lines(lines, file_headers(lines))


def ingested(typed: DataFrame) -> DataFrame:
    """Readable deposits of :func:`typed_lines`, in the typed deposit schema."""
    return typed.where(F.col("reason").isNull()).select(*schema.CSV_DEPOSITS.fieldNames())


def quarantined(typed: DataFrame) -> DataFrame:
    """Unreadable lines of :func:`typed_lines`: ``file_name, line_no, line, reason``."""
    return typed.where(F.col("reason").isNotNull()).select(*schema.QUARANTINE.fieldNames())


def _joined_names(names: Column) -> Column:
    return F.array_join(F.array_sort(names), ",")


def csv_file_audit(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per file: ``total_lines`` (header included), ``ingested_lines``,
    ``quarantined_lines``, ``missing_columns`` (required columns its header
    lacks, as the header spells them) and ``ignored_columns`` (header names
    outside the eleven), both sorted by code point and joined with ','."""
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("total_lines"))
    outcome = typed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("ingested_lines"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("quarantined_lines"),
    )
    known = F.array(*[F.lit(c) for c in EXPORT_COLUMNS])
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    headers = file_headers(lines).select(
        "file_name",
        _joined_names(F.array_except(required, F.col("header"))).alias("missing_columns"),
        _joined_names(F.array_except(F.col("header"), known)).alias("ignored_columns"),
    )
    all_required = F.lit(",".join(sorted(REQUIRED_COLUMNS)))
    return (
        totals.join(outcome, "file_name", "left")
        .join(headers, "file_name", "left")
        .select(
            "file_name",
            "total_lines",
            F.coalesce(F.col("ingested_lines"), F.lit(0)).cast("bigint").alias("ingested_lines"),
            F.coalesce(F.col("quarantined_lines"), F.lit(0)).cast("bigint").alias("quarantined_lines"),
            F.coalesce(F.col("missing_columns"), all_required).alias("missing_columns"),
            F.coalesce(F.col("ignored_columns"), F.lit("")).alias("ignored_columns"),
        )
    )
