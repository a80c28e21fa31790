"""Text column builders for report labels and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels keep this many characters of the partner name.
SLUG_LENGTH = 28


def partner_slug(name: Column) -> Column:
    """Short report label: every U+0020 space removed, cut to 28 characters.

    Other white space and case are kept. Two partners can share a slug, so
    outputs are never keyed by it.
    """
    return F.substring(F.replace(name, F.lit(" "), F.lit("")), 1, SLUG_LENGTH)


def plain_name(name: Column) -> Column:
    """A name in lower case, without white space around it and with single spaces
    inside; white space is any that Unicode knows."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def column_names(values: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """A safe column name for each value: lower case, each run of other characters
    than letters and digits replaced by ``_`` ("Corvane Finance" ->
    "corvane_finance"). A name that is taken gets a number ("flat_a_2")."""
    names: list[str] = []
    for value in values:
        plain = name = re.sub(r"[\W_]+", "_", value.lower())
        number = 1
        while name in names or name in taken:
            number += 1
            name = f"{plain}_{number}"
        names.append(name)
    return names
