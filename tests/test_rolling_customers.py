"""Rolling customer counts against counting the customers of every month anew."""

import datetime as dt
import random

from pyspark.sql import functions as F

from termbill.operators import balances


def _deposits(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        start = dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randrange(1500))
        rows.append((rng.choice(["A", "B", None]), rng.randrange(12), start, start + dt.timedelta(days=rng.choice([0, 20, 90, 500]))))
    rows.append(("C", 1, dt.datetime(2020, 5, 31), dt.datetime(2031, 1, 1)))
    rows.append(("C", 1, dt.datetime(2033, 2, 1), dt.datetime(2033, 2, 1)))
    return rows, spark.createDataFrame(rows, "partner string, customer_id long, created_at_ist timestamp_ntz, maturity_at_ist timestamp_ntz")


def test_counts_equal_those_of_every_month(spark):
    rows, deposits = _deposits(spark)
    active = {}
    for partner, customer, start, end in rows:
        for month in range(start.year * 12 + start.month - 1, end.year * 12 + end.month):
            if partner:
                active.setdefault((partner, month), set()).add(customer)
    want = {
        (p, f"{m // 12}-{m % 12 + 1:02d}", len(found), len(set().union(*[active.get((p, k), set()) for k in range(m - 11, m + 1)])))
        for (p, m), found in active.items()
    }
    got = balances.rolling_active_customers(deposits).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_deposits_are_not_split_into_months(spark):
    counts = balances.rolling_active_customers(_deposits(spark)[1].where(F.col("customer_id") > 0))
    first_sums = counts._jdf.queryExecution().optimizedPlan().toString().rsplit("Aggregate", 1)[1]
    assert "explode" not in first_sums
