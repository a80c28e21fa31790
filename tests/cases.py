"""Small inputs built by the tests. Partner names, ids and amounts are made
up for the tests."""

from decimal import Decimal

from pyspark.sql import SparkSession

from termbill import schema

CARD_ROWS = [
    ("Flat A", None, Decimal("0.005000"), "Provided"),
    ("Flat B", None, Decimal("0.003500"), "Provided"),
    ("Flat C", None, Decimal("0.001500"), "Estimated"),
    ("Flat D", None, Decimal("0.001000"), "Partner file"),
    ("Tiered E", 12, Decimal("0.003983"), "Partner file"),
    ("Tiered E", 15, Decimal("0.003644"), "Partner file"),
    ("Tiered E", 18, Decimal("0.003983"), "Partner file"),
    ("Tiered E", 24, Decimal("0.005763"), "Partner file"),
    ("Tiered F", 12, Decimal("0.002600"), "Partner file"),
    ("Tiered F", 18, Decimal("0.002600"), "Partner file"),
    ("Tiered F", 36, Decimal("0.010200"), "Partner file"),
]

HEADER = (
    "transaction_id,Partner,fd_status,interest_rate,investment_period,created_at_ist,"
    "maturity_at_ist,updated_at_ist,amount,maturity_amount,interest_payout"
)

# One export file whose lines each exercise a billing rule; order matters.
EDGE_LINES = [
    HEADER,
    "span,Flat A,WITHDRAW,7,12,2025-01-15 10:00:00,2025-03-10 09:00:00,2025-01-20 10:00:00,100000,,",
    "span,Flat A,OPEN,7,12,2025-01-15 10:00:00,2025-03-10 09:00:00,,999999,,",
    "same_day,Flat A,MATURED,7,12,2025-01-15 10:00:00,2025-01-15 10:00:00,,100000,,",
    "leap,Flat A,MATURED,7,12,2024-02-01 00:00:00,2024-02-29 00:00:00,,100000,,",
    "year_end,Flat A,MATURED,7,12,2024-12-31 23:00:00,2025-01-01 01:00:00,,100000,,",
    "no_end,Flat A,IN_PROGRESS,7,,2025-01-15 10:00:00,,2025-01-20 10:00:00,100000,,",
    "hour_early,Flat A,OPEN,7,12,2025-01-15 10:00:00,2025-01-15 09:00:00,2025-01-16 10:00:00,100000,,",
    "bad_first,Flat A,OPEN,7,12,2025-01-15 10:00:00,,,100000,,",
    "bad_first,Flat A,OPEN,7,12,2025-01-15 10:00:00,2025-01-20 10:00:00,,100000,,",
    "both_early,Flat A,OPEN,7,12,2025-01-15 10:00:00,2025-01-01 10:00:00,2025-01-02 10:00:00,100000,,",
    "no_start,Flat A,OPEN,7,12,,2025-01-20 10:00:00,,100000,,",
    "unrated,Unrated G,OPEN,7,12,2025-01-15 10:00:00,2025-01-16 10:00:00,,100000,,",
    "no_partner,,OPEN,7,12,2025-01-15 10:00:00,2025-01-16 10:00:00,,100000,,",
    "no_amount,Flat B,OPEN,7,12,2025-01-15 10:00:00,2025-01-16 10:00:00,,NA,,",
    "tie_down,Flat A,OPEN,7,12,2099-06-01 10:00:00,2099-06-01 10:00:00,,3.65,,",
    "tie_up,Flat A,OPEN,7,12,2099-06-01 10:00:00,2099-06-01 10:00:00,,10.95,,",
    ",Flat D,OPEN,7,12,2025-01-15 10:00:00,2025-01-15 10:00:00,,365000,,",
    ",Flat D,OPEN,7,12,2025-01-15 10:00:00,2025-01-15 10:00:00,,730000,,",
]


def card(spark: SparkSession):
    return spark.createDataFrame(CARD_ROWS, schema.RATE_CARDS)


def lines(spark: SparkSession, texts, file_name="edge.csv"):
    rows = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema.CSV_LINES)
