"""Fees equal exact decimal arithmetic, whether or not they fit 64-bit numbers."""

import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

from pyspark.sql import functions as F

from termbill.functions.money import accrual_act365


def _fee(amount, rate, days):
    with localcontext(prec=60):
        return None if amount is None else (amount * rate * days / 365).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)


def _fees(spark):
    """Amounts made up for the test: any size, around the limit of quick fees, and such
    that a fee ends in just half a unit."""
    pick = random.Random(5)
    cases = [(Decimal(pick.randrange(-(10**n), 10**n)).scaleb(-2), Decimal(pick.randrange(10**6)).scaleb(-6), pick.randint(0, 31)) for n in range(1, 16) for _ in range(60)]
    cases += [(Decimal(sign * k) * 365, Decimal("0.000050"), d) for k in range(1, 9) for d in (1, 2, 3, 31) for sign in (1, -1)]
    cases += [(Decimal(sign * k) * Decimal("3.65"), Decimal("0.005000"), 1) for k in range(1, 9) for sign in (1, -1)]
    cases += [(Decimal(s) * Decimal(10**9) + Decimal(c).scaleb(-2), Decimal("1.000000"), 31) for s in (1, -1) for c in (-1, 0, 1)]
    cases += [(None, Decimal("0.05"), 3)]
    return cases, spark.createDataFrame(cases, "amount decimal(18,2), rate decimal(7,6), days int")


def test_fees_equal_exact_arithmetic(spark):
    cases, table = _fees(spark)
    got = [r["fee"] for r in table.select(accrual_act365(F.col("amount"), F.col("rate"), F.col("days")).alias("fee")).collect()]
    assert got == [_fee(*c) for c in cases]
    assert any((a * r * d / 365 * 20000) % 2 == 1 for a, r, d in cases if a)


def test_usual_fees_are_worked_out_in_whole_numbers(spark):
    plan = _fees(spark)[1].select(accrual_act365(F.col("amount"), F.col("rate"), F.col("days")))._jdf.queryExecution().optimizedPlan().toString()
    assert " div " in plan and plan.index(" div ") < plan.index("bround")
