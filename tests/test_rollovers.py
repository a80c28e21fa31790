"""Rollovers against matching one deposit after the other. All deposits are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from termbill import schema
from termbill.operators import cleaning, rollovers
from termbill.sources import tables

START = dt.datetime(2025, 1, 1)


def one_by_one(deposits, days=30):
    """``id, next id`` of each match; deposits are ``id, seq, customer, created, maturity``."""
    found, used = set(), set()
    by_customer = {}
    for d in deposits:
        by_customer.setdefault(d[2], []).append(d)
    for own in by_customer.values():
        opened = sorted(own, key=lambda d: (d[3], d[1]))
        for first in sorted(own, key=lambda d: (d[4], d[1])):
            for new in opened:
                if new[3] > first[4] + dt.timedelta(days=days):
                    break
                if new[3] >= first[4] and (new[3], new[1]) > (first[3], first[1]) and new[0] not in used:
                    used.add(new[0])
                    found.add((first[0], new[0]))
                    break
    return found


def extract(spark, deposits):
    fields = ("transaction_id", "record_seq", "customer_id", "created_at_ist", "maturity_at_ist")
    rows = [dict(zip(fields, d)) | {"amount": Decimal("5.00")} for d in deposits]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.DEPOSIT_RECORDS.fieldNames()) for r in rows], schema.DEPOSIT_RECORDS)


@pytest.mark.parametrize("span, terms", [(400, (0, 0, 3, 30, 90)), (40, (0, 0, 0, 1, 2, 5)), (3000, (0, 10, 700)), (3, (0, 0, 1))])
def test_equals_matching_one_by_one(spark, span, terms):
    pick = random.Random(span)
    deposits, positions = [], pick.sample(range(10_000), 900)
    for k, seq in enumerate(positions):
        created = START + dt.timedelta(days=pick.randrange(span), hours=pick.choice([0, 0, 0, 7]))
        end = created + dt.timedelta(days=pick.choice(terms), microseconds=pick.choice([0, 0, 0, 1]))
        deposits.append((f"d{k}", seq, pick.choice([1, 1, 1, 2, 3, k]), created, end))
    nameless = (None, 10_001, 1, START, START)
    got = rollovers.deposit_rollovers(cleaning.repaired_deposits(extract(spark, [*deposits, nameless]))).collect()
    want = one_by_one(deposits)
    assert len(got) == len(want) > 20
    assert {(r["transaction_id"], r["next_transaction_id"]) for r in got} == want


def test_last_moment_and_empty_table(spark):
    month = dt.timedelta(days=30)
    late = dt.timedelta(microseconds=1)
    deposits = [
        ("a", 1, 1, START, START + month), ("b", 2, 1, START + 2 * month, START + 9 * month),
        ("c", 3, 2, START, START + month), ("d", 4, 2, START + 2 * month + late, START + 9 * month),
    ]
    found = rollovers.deposit_rollovers(cleaning.repaired_deposits(extract(spark, deposits)))
    assert [(r["transaction_id"], r["next_transaction_id"]) for r in found.collect()] == [("a", "b")]
    assert rollovers.deposit_rollovers(cleaning.repaired_deposits(extract(spark, []))).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, data_dir, name):
    repaired = cleaning.repaired_deposits(tables.read_deposit_records(spark, f"{data_dir}/{name}"))
    usable = repaired.where(cleaning.window_usable()).where("transaction_id is not null")
    columns = ["transaction_id", "record_seq", "customer_id", "created_at_ist", "maturity_at_ist"]
    got = rollovers.deposit_rollovers(repaired).select("transaction_id", "next_transaction_id").collect()
    want = one_by_one([tuple(r) for r in usable.select(*columns).collect()])
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("limit", [0, 5, 300])
def test_customers_of_any_size_together(spark, monkeypatch, limit):
    monkeypatch.setattr(rollovers, "MAX_IN_ONE_TASK", limit)
    pick = random.Random(8)
    deposits = []
    for k, seq in enumerate(pick.sample(range(10_000), 1200)):
        created = START + dt.timedelta(days=pick.randrange(60))
        deposits.append((f"d{k}", seq, pick.choice([-1, 2, 2, 3 + k % 200]), created, created + dt.timedelta(days=pick.choice([0, 0, 2, 9]))))
    got = rollovers.deposit_rollovers(cleaning.repaired_deposits(extract(spark, deposits)))
    assert {(r["transaction_id"], r["next_transaction_id"]) for r in got.collect()} == one_by_one(deposits)


def test_small_customers_are_not_split_into_events(spark, monkeypatch):
    split = []
    events = rollovers._events
    monkeypatch.setattr(rollovers, "_events", lambda usable, days: split.append(usable.count()) or events(usable, days))
    deposits = [(f"d{k}", k, k % 9, START, START) for k in range(90)]
    assert rollovers.deposit_rollovers(cleaning.repaired_deposits(extract(spark, deposits))).count() == 81
    assert split == [0]
