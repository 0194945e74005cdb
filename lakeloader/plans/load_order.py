"""The order in which a manifest's tables should load, so that referenced rows are there first.

References are found in the data: a column refers to another table's key when it
is named like it and nearly all of its values occur there. The share is measured on
the values with the smallest hashes, a sample that is the same in every run and whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLED_VALUES = 4096
LEAST_SHARE = 0.9


def bare_name(column: str) -> str:
    """A column's name without its prefix up to the first underscore."""
    return column.split("_", 1)[-1]


def key_column(table: DataFrame) -> str | None:
    """The table's first column, if it holds no value twice."""
    name = table.columns[0]
    repeated = table.where(F.col(f"`{name}`").isNotNull()).groupBy(f"`{name}`").count().where("count > 1")
    return name if repeated.isEmpty() else None


def contained_share(column: DataFrame, key: DataFrame) -> float:
    """About which share of a column's distinct values occur in a key; 0 without values. Both frames have one column."""
    values, keys = column.toDF("value").dropna().distinct(), key.toDF("value")
    sample = values.orderBy(F.xxhash64("value"), "value").limit(SAMPLED_VALUES)
    hits = keys.join(F.broadcast(sample), "value", "left_semi").distinct().count()
    return hits / max(1, sample.count())


def find_references(tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """Per table the names of the other tables it refers to."""
    keys = {name: key for name, table in tables.items() if (key := key_column(table))}
    found: dict[str, list[str]] = {}
    for name, table in tables.items():
        named_alike = lambda other: [c for c in table.columns if bare_name(c) == bare_name(keys[other])]
        found[name] = sorted(
            other
            for other in keys
            if other != name and any(contained_share(table.select(f"`{c}`"), tables[other].select(f"`{keys[other]}`")) >= LEAST_SHARE for c in named_alike(other))
        )
    return found


def load_levels(references: Mapping[str, list[str]]) -> dict[str, int | None]:
    """0 for tables that refer to none, else one more than the highest level they refer to; None in a cycle or behind one."""
    levels: dict[str, int | None] = {}
    while ready := [name for name, others in references.items() if name not in levels and all(other in levels for other in others)]:
        levels |= {name: max((levels[other] + 1 for other in references[name]), default=0) for name in ready}
    return {name: levels.get(name) for name in references}
