"""Key lists of manifest entries and key predicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_key(primary_key: str | None) -> list[str]:
    """Split a comma-separated key, trimming parts and dropping blanks and repeats.

    The first appearance of a part fixes its position. ``None`` gives an empty list.
    """
    if primary_key is None:
        return []
    seen: list[str] = []
    for part in primary_key.split(","):
        name = part.strip()
        if name and name not in seen:
            seen.append(name)
    return seen


def split_key_col(col: Column | str) -> Column:
    """Column form of :func:`split_key`; NULL gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.transform(F.split(c, ","), lambda p: F.trim(p))
    kept = F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(kept)


def all_present(keys: Sequence[str]) -> Column:
    """True when no part of the key is NULL."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def any_missing(keys: Sequence[str]) -> Column:
    return ~all_present(keys)
