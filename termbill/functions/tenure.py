"""Tenure column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_tenure(period: Column) -> Column:
    """A missing tenure (null or NaN) becomes 0.0 months; other values stay."""
    return F.when(period.isNull() | F.isnan(period), F.lit(0.0)).otherwise(period)


def tenure_round(period: Column) -> Column:
    """Whole months, halves to the even neighbour (13.5 -> 14, 16.5 -> 16).

    ``bround`` rounds half to even, which is how tiers are chosen; ``round``
    would send 16.5 to 17. A missing tenure counts as 0.
    """
    return F.bround(fill_tenure(period), 0).cast("int")
