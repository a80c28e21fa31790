"""Calendar column builders for billing windows.

A deposit is active over a window of calendar dates that includes both ends.
Times of day matter only when deciding whether a maturity is usable; billing
itself counts whole dates, with no time zone conversion (all times are
wall-clock ``timestamp_ntz``).
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_billing_date(ts: Column) -> Column:
    """Drop the time of day from a wall-clock timestamp."""
    return ts.cast("date")


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def month_end(first: Column) -> Column:
    """Last day of a month given its first day (29 February in leap years)."""
    return F.last_day(first)


def next_month_start(first: Column) -> Column:
    """First day of the following month, rolling over into January."""
    return F.add_months(first, 1)


def months_touched(start: Column, end: Column) -> Column:
    """First days of every month sharing a day with ``[start, end]``.

    Both bounds are truncated to their month before the sequence is built, so
    a window from 31 January to 1 March yields January, February and March. An
    inverted or incomplete window yields an empty array, never an error.
    """
    first, last = month_start(start), month_start(end)
    return F.when(
        start.isNotNull() & end.isNotNull() & (start <= end),
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


#: Years whose months are looked up in lists made beforehand; those of others are worked out.
_LISTED = range(1900, 2200)


def month_number(d: Column) -> Column:
    """The month of a date as a number: 0 for January of the year 0, 1 for the next month."""
    return F.year(d) * 12 + F.month(d) - 1


def months_from_to(first: Column, last: Column) -> Column:
    """The month numbers from ``first`` to ``last``; none if they are missing or inverted."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _list(entry: Callable[[int, int], str], kind: str) -> Column:
    """An entry for each month of the listed years."""
    return F.split(F.lit(",".join(entry(y, m) for y in _LISTED for m in range(1, 13))), ",").cast(f"array<{kind}>")


def _looked_up(number: Column, entries: Column, other: Callable[[Column], Column]) -> Column:
    """The month's entry in a list, many times faster than working it out by ``other``
    from the month's first day."""
    listed = F.get(entries, number - _LISTED[0] * 12)
    return F.coalesce(listed, other(F.add_months(F.lit("1900-01-01").cast("date"), number - 1900 * 12)))


def first_day_of(number: Column) -> Column:
    """The first day of a month given by its number."""
    return _looked_up(number, _list(lambda y, m: f"{y}-{m:02d}-01", "date"), lambda first: first)


def length_of(number: Column) -> Column:
    """The days of a month given by its number, 28 to 31."""
    return _looked_up(number, _lengths(), lambda first: F.dayofmonth(month_end(first)))


def label_of(number: Column) -> Column:
    """The ``YYYY-MM`` label of a month given by its number."""
    return _looked_up(number, _labels(), month_label)


def _lengths() -> Column:
    return _list(lambda y, m: str(monthrange(y, m)[1]), "int")


def _labels() -> Column:
    return _list(lambda y, m: f"{y}-{m:02d}", "string")


def _for_each_month(start: Column, end: Column, entries: Column, other: Callable[[Column], Column]) -> Column:
    """An array with an entry for every month that :func:`months_touched` has, from a list if it can be."""
    first, last = month_number(start), month_number(end)
    part = F.slice(entries, first - _LISTED[0] * 12 + 1, F.greatest(last - first + 1, F.lit(0)))
    inside = (F.year(start) >= _LISTED[0]) & (F.year(end) <= _LISTED[-1]) & (start <= end)
    return F.when(inside, part).otherwise(F.transform(months_touched(start, end), other))


def month_lengths(start: Column, end: Column) -> Column:
    """The number of days of every month touched, whole months counted."""
    return _for_each_month(start, end, _lengths(), lambda first: F.dayofmonth(month_end(first)))


def month_labels(start: Column, end: Column) -> Column:
    """The ``YYYY-MM`` labels of every month touched."""
    return _for_each_month(start, end, _labels(), month_label)


def overlap_days(start: Column, end: Column, first: Column) -> Column:
    """Days of the month starting at ``first`` inside ``[start, end]``, both ends counted."""
    days = F.datediff(F.least(end, month_end(first)), F.greatest(start, first)) + F.lit(1)
    return F.greatest(days, F.lit(0)).cast("int")


def month_label(first: Column) -> Column:
    """``YYYY-MM`` text of a month; such labels sort in time order.

    Four-digit years are put together from numbers, which is many times faster than
    formatting a date."""
    months = F.array(*[F.lit(f"-{m:02d}") for m in range(1, 13)])
    quick = F.concat(F.year(first).cast("string"), F.get(months, F.month(first) - 1))
    return F.when(F.year(first).between(1000, 9999), quick).otherwise(F.date_format(first, "yyyy-MM"))


def elapsed_days(created: Column, maturity: Column) -> Column:
    """Whole 24-hour periods from ``created`` to ``maturity``, fractions dropped."""
    return F.timestamp_diff("DAY", created, maturity).cast("bigint")
