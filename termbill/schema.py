"""Column names, types and fixed texts shared by the billing steps."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(7, 6)
LINE_FEE = T.DecimalType(18, 4)
SUM_MONEY = T.DecimalType(28, 2)
SUM_FEE = T.DecimalType(28, 4)

DEPOSIT_RECORDS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("record_seq", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("partner", T.StringType()),
        T.StructField("fd_status", T.StringType()),
        T.StructField("interest_rate", T.DoubleType()),
        T.StructField("investment_period", T.DoubleType()),
        T.StructField("created_at_ist", T.TimestampNTZType()),
        T.StructField("maturity_at_ist", T.TimestampNTZType()),
        T.StructField("updated_at_ist", T.TimestampNTZType()),
        T.StructField("amount", MONEY),
        T.StructField("maturity_amount", MONEY),
        T.StructField("interest_payout", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

RATE_CARDS = T.StructType(
    [
        T.StructField("partner", T.StringType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("annual_rate", RATE),
        T.StructField("source", T.StringType()),
    ]
)

PARTNER_STATEMENTS = T.StructType(
    [
        T.StructField("partner", T.StringType()),
        T.StructField("month_label", T.StringType()),
        T.StructField("partner_billing", MONEY),
        T.StructField("partner_fd_count", T.LongType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed deposits read from CSV exports: the eleven export columns plus the
# line's position, which stands in for file order.
CSV_DEPOSITS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("partner", T.StringType()),
        T.StructField("fd_status", T.StringType()),
        T.StructField("interest_rate", T.DoubleType()),
        T.StructField("investment_period", T.DoubleType()),
        T.StructField("created_at_ist", T.TimestampNTZType()),
        T.StructField("maturity_at_ist", T.TimestampNTZType()),
        T.StructField("updated_at_ist", T.TimestampNTZType()),
        T.StructField("amount", MONEY),
        T.StructField("maturity_amount", MONEY),
        T.StructField("interest_payout", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Note attached to every reconciliation row: why our figures run higher than
# the partners' own.
RECONCILIATION_NOTE = (
    "Our calc includes WITHDRAW FDs through maturity; partner excludes them"
)
