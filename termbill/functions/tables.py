"""Small tables made of a row's own columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_of(names: list[str], *rows: list[Column]) -> Column:
    """An array with one entry for each of ``rows``, to be expanded by ``inline``."""
    return F.array(*[F.struct(*[value.alias(name) for name, value in zip(names, row, strict=True)]) for row in rows])
