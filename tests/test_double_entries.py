"""Double entries against a search over all pairs. All deposits are made up."""

import datetime as dt
import random
from decimal import Decimal

from termbill import schema
from termbill.operators import cleaning, double_entries
from tests.cases import card


def test_equals_a_search_over_all_pairs(spark):
    pick, start = random.Random(8), dt.datetime(2025, 1, 1)
    amounts = [Decimal(a) for a in ("0.00", "0.01", "100.00", "101.00", "101.01", "99.00", "-100.00", "-101.00", "5000.00", "4950.00", "4949.99")]
    deposits = []
    for k in range(500):
        created = start + dt.timedelta(hours=12 * pick.randrange(12), microseconds=pick.choice([0, 0, 1]))
        deposits.append((f"d{k}" if k else None, k * 7 % 500, pick.randrange(3), pick.choice(["Flat A", "flat a", None]), created, pick.choice([*amounts, None])))
    fields = ("transaction_id", "record_seq", "customer_id", "partner", "created_at_ist", "amount")
    rows = [dict(zip(fields, d)) | {"maturity_at_ist": dt.datetime(2025, 3, 1)} for d in deposits]
    extract = spark.createDataFrame([tuple(r.get(c) for c in schema.DEPOSIT_RECORDS.fieldNames()) for r in rows], schema.DEPOSIT_RECORDS)
    want = set()
    known = sorted((d for d in deposits if None not in (d[0], d[3], d[5])), key=lambda d: (d[4], d[1]))
    for at, later in enumerate(known):
        for first in reversed(known[:at]):
            close = later[4] - first[4] <= dt.timedelta(hours=24) and 100 * abs(later[5] - first[5]) <= abs(first[5])
            if close and later[2:4] == first[2:4]:
                want.add((later[0], first[0], later[5], first[5], (later[4] - first[4]) // dt.timedelta(seconds=1)))
                break
    found = double_entries.double_entries(cleaning.repaired_deposits(extract), card(spark)).collect()
    got = {(r["transaction_id"], r["original_id"], r["amount"], r["original_amount"], r["seconds_apart"]) for r in found}
    assert got == want and len(found) == len(want) > 100
    assert all((r["total_billing"] != 0) == (r["partner"] == "Flat A" and abs(r["amount"]) > 1) for r in found)


def test_the_search_for_pairs_runs_once(spark):
    nothing = spark.createDataFrame([], schema.DEPOSIT_RECORDS)
    found = double_entries.double_entries(cleaning.repaired_deposits(nothing), card(spark))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 0 and "row_number" not in plan and "_band" not in plan
