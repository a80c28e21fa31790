"""Calendar splitting and fee rounding checked against brute force in Python."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termbill.operators import audit, periods
from termbill.functions.money import accrual_act365
from pyspark.sql import functions as F

windows = st.lists(
    st.tuples(
        st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2031, 12, 31)),
        st.integers(min_value=0, max_value=900),
    ),
    min_size=1,
    max_size=25,
)


def _day_counts(start, days):
    counts = Counter()
    for k in range(days + 1):
        d = start + dt.timedelta(days=k)
        counts[(d.year, d.month)] += 1
    return counts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(windows)
def test_months_match_day_by_day_count(spark, items):
    rows = [(f"w{i}", s, s + dt.timedelta(days=n)) for i, (s, n) in enumerate(items)]
    df = spark.createDataFrame(rows, "transaction_id string, start_date date, end_date date")
    got = periods.with_active_days(periods.explode_months(df)).collect()
    by_id = {}
    for r in got:
        key = (r["month_start"].year, r["month_start"].month)
        assert 1 <= r["active_days"] <= 31
        assert key not in by_id.setdefault(r["transaction_id"], {})
        by_id[r["transaction_id"]][key] = r["active_days"]
    for i, (s, n) in enumerate(items):
        assert by_id[f"w{i}"] == dict(_day_counts(s, n))


fees = st.lists(
    st.tuples(
        st.decimals(min_value=Decimal("-1000000"), max_value=Decimal("100000000"), places=2),
        st.decimals(min_value=Decimal("0"), max_value=Decimal("0.1"), places=6),
        st.integers(min_value=0, max_value=31),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fees)
def test_accrual_is_exact_half_even(spark, items):
    df = spark.createDataFrame(items, "amount decimal(18,2), rate decimal(7,6), days int")
    got = [r[0] for r in df.select(accrual_act365(F.col("amount"), F.col("rate"), F.col("days"))).collect()]
    want = [
        (a * r * d / Decimal(365)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)
        for a, r, d in items
    ]
    assert got == want


def test_rounding_ties_go_to_even(spark):
    # 3.65 x 0.005 / 365 = 0.00005 exactly and 10.95 x 0.005 / 365 = 0.00015
    df = spark.createDataFrame(
        [(Decimal("3.65"),), (Decimal("10.95"),), (Decimal("-3.65"),)], "amount decimal(18,2)"
    )
    got = [r[0] for r in df.select(accrual_act365(F.col("amount"), F.lit(Decimal("0.005")), F.lit(1))).collect()]
    assert got == [Decimal("0.0000"), Decimal("0.0002"), Decimal("0.0000")]
