"""Percentiles of deposit sizes against sorted amounts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

import pytest

from termbill.operators import deposit_sizes
from termbill.plans import queries


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ranks_are_right(spark, data_dir, name):
    valid = queries.filter_valid_windows(spark, f"{data_dir}/{name}").where("partner is not null and amount is not null")
    sizes = defaultdict(list)
    for partner, opened, amount in valid.select("partner", "created_at_ist", "amount").collect():
        quarter = (opened.month + 2) // 3
        for period in (f"{opened:%Y-%m}", f"{opened.year}-Q{quarter}", f"{opened.year}"):
            sizes[partner, period].append(amount)
    found = queries.deposit_size_percentiles(spark, f"{data_dir}/{name}").collect()
    assert {(r["partner"], r["period"]) for r in found} == set(sizes) and len(found) == len(sizes)
    for row in found:
        amounts = sorted(sizes[row["partner"], row["period"]])
        n = len(amounts)
        assert row["fd_count"] == n
        for p in deposit_sizes.PERCENTS:
            if n <= deposit_sizes.ACCURACY:
                assert row[f"p{p}"] == amounts[ceil(n * p / 100) - 1]
            else:
                off = 0.005 * n
                assert bisect_left(amounts, row[f"p{p}"]) - off <= n * p / 100 <= bisect_right(amounts, row[f"p{p}"]) + off


def test_large_periods_and_empty_tables(spark):
    deposits = spark.range(200_000).selectExpr(
        "'Flat A' partner", "timestamp_ntz '2025-01-05 00:00:00' + make_dt_interval(cast(id % 300 as int)) created_at_ist",
        "cast(id * 7919 % 200000 as decimal(18,2)) amount",
    )
    year = deposit_sizes.size_percentiles(deposit_sizes.size_sketches(deposits)).where("period_type = 'year'").first()
    assert year["fd_count"] == 200_000
    for p in deposit_sizes.PERCENTS:
        assert abs(float(year[f"p{p}"]) - 2000 * p) < 1000
    assert deposit_sizes.size_percentiles(deposit_sizes.size_sketches(deposits.limit(0))).count() == 0
