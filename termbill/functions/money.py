"""Exact decimal arithmetic for fees.

Money stays in decimals end to end. A line fee is
``amount x annual_rate x active_days / 365``, computed exactly and rounded half
to even at four decimals; partner-month totals are sums of those line fees,
rounded half to even at two decimals. Rounding is staged this way on purpose:
deposit totals stay at four decimals and need not add up to partner totals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from termbill import schema

# Actual/365 Fixed: the divisor is 365 in every year, leap years included.
DAY_COUNT_BASIS = 365


def accrual_act365(amount: Column, rate: Column, days: Column) -> Column:
    """Fee for ``days`` of principal ``amount`` at ``rate`` a year, 4 decimals.

    ``days`` is cast to ``decimal(3,0)`` and the basis to ``decimal(3,0)`` so the
    quotient keeps twelve decimals (``decimal(34,12)``): no half-way case can be
    created by an intermediate rounding. A null amount gives a null fee. Interest of less
    than a billion a year is worked out in whole numbers, many times faster.
    """
    exact = (
        amount.cast(schema.MONEY)
        * rate.cast(schema.RATE)
        * days.cast("decimal(3,0)")
        / F.lit(DAY_COUNT_BASIS).cast("decimal(3,0)")
    )
    return F.coalesce(_accrual_in_units(amount, rate, days), F.bround(exact, 4).cast(schema.LINE_FEE))


def _accrual_in_units(amount: Column, rate: Column, days: Column) -> Column:
    """The fee worked out in 64-bit numbers, or null if a year's interest is too large."""
    yearly = (amount.cast(schema.MONEY) * rate.cast(schema.RATE)).try_cast("decimal(17,8)")
    interest = (yearly * F.lit(10**8)).cast("bigint") * days
    divisor = F.lit(DAY_COUNT_BASIS * 10**4).cast("bigint")
    rest = F.pmod(interest, divisor)
    below = F.call_function("div", interest - rest, divisor)
    # Up if more than half is left, or just half and the fee below is odd.
    up = rest * 2 + below.bitwiseAND(F.lit(1).cast("bigint")) > divisor
    return ((below + up.cast("bigint")).cast("decimal(13,0)") * F.lit(Decimal("0.0001"))).cast(schema.LINE_FEE)


def round_money(value: Column, scale: int = 2, precision: int = 28) -> Column:
    """Round a decimal half to even (0.005 -> 0.00, 0.015 -> 0.02)."""
    return F.bround(value, scale).cast(f"decimal({precision},{scale})")


def sum_or_zero(value: Column, data_type) -> Column:
    """Sum skipping nulls, 0 when every value is null."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)
