"""Matured deposits matched to the customer's next new deposit, each used once.

A customer's matured deposits queue up in the order of their maturity. Every new deposit
takes the first one in the queue, and one that has waited ``days`` leaves it. So the
match of a deposit depends on all earlier ones of the customer.

To match the deposits of a large customer in many tasks, the queue is kept as one number:
how many matured deposits have been taken or have left. A new deposit adds one to it, but
keeps it between the number that have left and the number that have matured. After any
run of such steps, the number less the new deposits so far is what it was before the run,
limited to a range. Tasks work out these ranges day by day, the ranges of whole days are
put together by customer, and with them every new deposit knows whom it takes.

Nearly all customers have few deposits. Theirs are brought together in one task and
matched one after the other, which takes a fraction of the work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termbill import schema
from termbill.functions.tables import rows_of
from termbill.operators import cleaning
from termbill.sources import sinks
from termbill.sources.tables import bounded_broadcast

#: How long after its maturity, in days of 24 hours, a deposit can be rolled over.
DAYS = 30
#: Customers with more deposits than this are matched in many tasks.
MAX_IN_ONE_TASK = 1000
#: At most so many of them are told apart by a broadcast.
MAX_BROADCAST_CUSTOMERS = 1_000_000

_NO_LIMIT = 1 << 62
_DAY = ["customer_id", "day"]
_COUNTS = ["matured", "opened", "left"]
_FIELDS = {f.name: f.dataType for f in schema.DEPOSIT_RECORDS.fields}
_ROLLOVER = T.StructType(
    [T.StructField(c, _FIELDS[c]) for c in ("customer_id", cleaning.ID, "partner", "amount", "maturity_at_ist")]
    + [T.StructField(f"next_{c}", _FIELDS[c]) for c in (cleaning.ID, "partner", "amount", "created_at_ist")]
)


def _within(value: Column, low: str, high: str) -> Column:
    return F.least(F.greatest(value, F.col(low)), F.col(high))


def _events(usable: DataFrame, days: int) -> DataFrame:
    """Three rows for each deposit: when it opens, matures and leaves the queue.

    At one instant, deposits mature before others open, and leave after that. One that
    matures as it opens can only be followed by those opened after it, by position.
    """
    created, maturity, seq = F.col("created_at_ist"), F.col("maturity_at_ist"), F.col("record_seq")
    at_once = (created == maturity).cast("int")
    deposit = lambda time: F.struct(cleaning.ID, "partner", "amount", time.alias("time"), seq.alias("seq"))
    nothing, zero, one = F.lit(None).cast(usable.select(deposit(created)).schema[0].dataType), F.lit(0), F.lit(1)
    events = rows_of(
        ["time", "phase", "seq", "at_once", *_COUNTS, "deposit"],
        [created, one, seq, zero, zero, one, zero, deposit(created)],
        [maturity, at_once, seq, at_once, one, zero, zero, deposit(maturity)],
        [maturity + F.make_dt_interval(days=F.lit(days)), F.lit(2), seq, zero, zero, zero, one, nothing],
    )
    return usable.select("customer_id", F.inline(events)).withColumn("day", F.unix_date(F.col("time").cast("date")))


def _counted(events: DataFrame) -> DataFrame:
    """Events with the customer's counts so far, themselves included. ``mixed`` marks
    instants at which several deposits mature, some of them as they open."""
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy(*_DAY).agg(*[F.sum(c).alias(c) for c in _COUNTS])
    before = before.select(*_DAY, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in _COUNTS])
    so_far = Window.partitionBy(*_DAY).orderBy("time", "phase", "seq", "at_once").rowsBetween(Window.unboundedPreceding, 0)
    instant = Window.partitionBy(*_DAY, "time")
    return events.join(before, _DAY).select(
        *_DAY, "time", "seq", "at_once", "deposit",
        (F.col("opened") == 1).alias("opens"),
        ((F.max("at_once").over(instant) == 1) & (F.sum("matured").over(instant) > 1)).alias("mixed"),
        *[(F.sum(c).over(so_far) + F.col(f"{c}_before")).alias(c) for c in _COUNTS],
    )


def _with_range_before(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Each row with the range (``low``, ``high``) that the ``least`` and ``most`` of all
    earlier rows of its group limit a number to, one after the other."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, low, high = None, -_NO_LIMIT, _NO_LIMIT
        for batch in batches:
            lows, highs = [], []
            keys = zip(*[batch.column(c).to_pylist() for c in group])
            for key, least, most in zip(keys, batch.column("least").to_pylist(), batch.column("most").to_pylist()):
                if key != current:
                    current, low, high = key, -_NO_LIMIT, _NO_LIMIT
                lows.append(low)
                highs.append(high)
                low, high = min(max(low, least), most), min(max(high, least), most)
            columns = [*batch.columns, pa.array(lows, pa.int64()), pa.array(highs, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "low", "high"])

    ranges = T.StructType([*rows.schema.fields, T.StructField("low", T.LongType()), T.StructField("high", T.LongType())])
    return rows.repartition(*group).sortWithinPartitions(*group, order).mapInArrow(run, ranges)


def _taken(counted: DataFrame) -> DataFrame:
    """``customer_id, number, next``: the new deposits that take a matured one, with its
    place among the customer's matured deposits."""
    least, most = F.col("left") - F.col("opened") + 1, F.col("matured") - F.col("opened")
    opened = counted.where("opens").select(*_DAY, *_COUNTS, F.col("deposit").alias("next"), least.alias("least"), most.alias("most"))
    opened = _with_range_before(opened, _DAY, "opened")
    whole = F.struct(_within(F.col("low"), "least", "most").alias("least"), _within(F.col("high"), "least", "most").alias("most"))
    days = opened.groupBy(*_DAY).agg(F.max_by(whole, "opened").alias("whole")).select(*_DAY, "whole.*")
    start = _with_range_before(days, ["customer_id"], "day").select(*_DAY, _within(F.lit(0), "low", "high").alias("start"))
    gone = _within(F.col("start"), "low", "high") + F.col("opened") - 1
    return (
        opened.join(start, _DAY)
        .select("customer_id", (F.greatest(gone, F.col("left")) + 1).alias("number"), "matured", "next")
        .where("number <= matured")
        .drop("matured")
    )


def _in_order(group: pa.Table) -> pa.Table:
    """Deal out the new deposits of one instant's matured ones again: each, in order,
    goes to the first by position that it can follow."""
    at, positions = group.column("time")[0].as_py(), group.column("seq").to_pylist()
    at_once = group.column("at_once").to_pylist()
    new = sorted((n["time"], n["seq"], k) for k, n in enumerate(group.column("next").to_pylist()) if n)
    rows = sorted(range(len(positions)), key=positions.__getitem__)
    waiting, rest = [(positions[k], k) for k in rows if not at_once[k]], [k for k in rows if at_once[k]][::-1]
    given = [None] * len(positions)
    for time, seq, k in new:
        while rest and (time > at or positions[rest[-1]] < seq):
            heappush(waiting, (positions[rest[-1]], rest.pop()))
        given[heappop(waiting)[1]] = k
    place = group.schema.get_field_index("next")
    return group.set_column(place, group.schema.field(place), group.column("next").take(pa.array(given, pa.int64())))


def _matches(customer: np.ndarray, created: np.ndarray, maturity: np.ndarray, seq: np.ndarray, wait: int) -> tuple[list[int], list[int]]:
    """The matured deposits and the new ones that they get, by their places in the arrays."""
    by_maturity, by_creation = np.lexsort((seq, maturity, customer)), np.lexsort((seq, created, customer))
    starts = np.flatnonzero(np.diff(customer[by_maturity], prepend=customer[by_maturity[:1]] - 1)).tolist()
    own, ends = list(zip(maturity[by_maturity].tolist(), created[by_maturity].tolist(), seq[by_maturity].tolist())), [*starts[1:], len(customer)]
    new = list(zip(created[by_creation].tolist(), seq[by_creation].tolist()))
    matured, following, taken = [], [], bytearray(len(customer))
    for start, end in zip(starts, ends):
        first = start
        for k in range(start, end):
            at, opened, position = own[k]
            while first < end and (taken[first] or new[first][0] < at):
                first += 1
            if first == end:
                break
            n = first
            while n < end and (taken[n] or new[n] <= (opened, position)):
                n += 1
            if n < end and new[n][0] <= at + wait:
                taken[n] = 1
                matured.append(k)
                following.append(n)
    return by_maturity[matured].tolist(), by_creation[following].tolist()


def _one_after_the_other(usable: DataFrame, days: int) -> DataFrame:
    """Rollovers of customers whose deposits fit one task together."""
    wait = days * 86_400_000_000

    def matched(deposits: pa.Table) -> pa.Table:
        numbers = [deposits.column(c).cast(pa.int64()).to_numpy() for c in ("customer_id", "created_at_ist", "maturity_at_ist", "record_seq")]
        first, following = _matches(*numbers, wait)
        old, new = deposits.take(pa.array(first, pa.int64())), deposits.take(pa.array(following, pa.int64()))
        columns = [old.column(c) for c in ("customer_id", cleaning.ID, "partner", "amount", "maturity_at_ist")]
        return pa.table([*columns, *[new.column(c) for c in (cleaning.ID, "partner", "amount", "created_at_ist")]], names=_ROLLOVER.fieldNames())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # of the customer that the next batch may go on with
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            last = pc.index(table.column("customer_id"), table.column("customer_id")[-1]).as_py() if len(table) else 0
            rest = table.slice(last)
            if last:
                yield from matched(table.slice(0, last)).to_batches()
        if rest:
            yield from matched(rest).to_batches()

    return usable.repartition("customer_id").sortWithinPartitions("customer_id").mapInArrow(run, _ROLLOVER)


def deposit_rollovers(repaired: DataFrame, days: int = DAYS) -> DataFrame:
    """Each matured deposit with the customer's next new one, opened at most ``days`` later.

    Matured deposits choose in the order of their maturity, then position, and each new
    one is taken once. Deposits without an id or a customer are left out; amount, partner
    and status play no part. One task holds at most what matures for one customer at one
    instant, and only if some of it was opened at that instant too.
    """
    known = F.col(cleaning.ID).isNotNull() & F.col("customer_id").isNotNull()
    columns = ["customer_id", "record_seq", cleaning.ID, "partner", "amount", "created_at_ist", "maturity_at_ist"]
    usable = repaired.where(cleaning.window_usable() & known).select(*columns)
    usable = sinks.checkpointed(usable.withColumn("amount", F.col("amount").cast(schema.MONEY)))
    large = usable.groupBy("customer_id").count().where(F.col("count") > MAX_IN_ONE_TASK).select("customer_id")
    large = bounded_broadcast(sinks.checkpointed(large), MAX_BROADCAST_CUSTOMERS)
    few = _one_after_the_other(usable.join(large, "customer_id", "left_anti"), days)
    return few.union(_in_many_tasks(usable.join(large, "customer_id", "left_semi"), days))


def _in_many_tasks(usable: DataFrame, days: int) -> DataFrame:
    """Rollovers of customers with any number of deposits."""
    counted = sinks.checkpointed(_counted(_events(usable, days)))
    matured = counted.where("not opens and deposit is not null").withColumnRenamed("matured", "number")
    matched = matured.join(_taken(counted), ["customer_id", "number"], "left")
    matched = matched.select("customer_id", "time", "seq", "at_once", "mixed", "deposit", "next")
    mixed = matched.where("mixed").groupBy("customer_id", "time").applyInArrow(_in_order, matched.schema)
    return (
        matched.where("not mixed")
        .union(mixed)
        .where("next is not null")
        .select(
            "customer_id",
            F.col("deposit")[cleaning.ID].alias(cleaning.ID),
            "deposit.partner",
            "deposit.amount",
            F.col("deposit.time").alias("maturity_at_ist"),
            F.col("next")[cleaning.ID].alias("next_transaction_id"),
            F.col("next.partner").alias("next_partner"),
            F.col("next.amount").alias("next_amount"),
            F.col("next.time").alias("next_created_at_ist"),
        )
    )
