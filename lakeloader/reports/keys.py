"""Which columns identify a table's rows, for tables that are loaded without a key.

Sets of columns are tried level by level, the smallest first. A set is dropped when
its columns have too few distinct values to tell all rows apart; one pass of
distinct-count sketches then judges all sets of a level, and only sets that come
close to one value a row are checked exactly. A check shuffles two digests a row, whatever the
table's width: one of the set's values and one of the whole row. If it fails, the rows behind some of the digests
are read, which gives pairs of different rows that agree in the set; all other columns in which such a
pair agrees are ruled out with it.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.sinks.lake import scratch_dir

SKETCH_BITS = 14
SKETCH_ERROR = 0.01
# Sketches are this many standard errors off at most.
MOST_ERRORS = 8
SKETCHES_PER_PASS = 60
MOST_WITNESSES = 500


def _distinct_counts(rows: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """An estimate of how many different values each set of columns has; NULL is a value."""
    counts = {}
    for at in range(0, len(sets), SKETCHES_PER_PASS):
        some = sets[at : at + SKETCHES_PER_PASS]
        sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)) for columns in some]
        counts.update(zip(some, rows.agg(*sketches).first()))
    return counts


def _digests(names: list[str]) -> Column:
    """A digest of each column's value; a NULL gets its own."""
    return F.struct(*[F.xxhash64(F.col(f"`{name}`"), F.col(f"`{name}`").isNull()).alias(name) for name in names])


def _digest(columns: Iterable[str]) -> Column:
    """One digest of the values of several columns."""
    return F.xxhash64(*[F.col(f"digests.`{c}`") for c in columns])


def _pairs(rows: DataFrame, columns: tuple[str, ...]) -> list[frozenset[str]]:
    """For pairs of different rows that share the values of ``columns``: all the columns in which they agree."""
    names = rows.schema["digests"].dataType.names
    pairs = rows.groupBy(*[f"row.`{c}`" for c in columns]).agg(F.min("digests").alias("one"), F.max("digests").alias("other")).where("one <> other")
    agreed = F.array_compact(F.array(*[F.when(F.col(f"one.`{c}`") == F.col(f"other.`{c}`"), F.lit(c)) for c in names]))
    return [frozenset(row[0]) for row in pairs.select(agreed).limit(MOST_WITNESSES).distinct().collect()]


def _agreements(rows: DataFrame, digests: DataFrame, columns: tuple[str, ...]) -> list[frozenset[str]]:
    """What ``_pairs`` finds, from the few rows whose digests show that there are such pairs. Empty if there are none."""
    names = digests.schema["digests"].dataType.names
    whole = digests.select(_digest(columns).alias("value"), _digest(names).alias("row"))
    shared = whole.groupBy("value").agg(F.min("row").alias("one"), F.max("row").alias("other")).where("one <> other")
    values = [row["value"] for row in shared.select("value").limit(MOST_WITNESSES).collect()]
    if not values:
        return []
    given = rows.select(F.struct(*[f"`{name}`" for name in names]).alias("row"), _digests(names).alias("digests"))
    # Different values can have one digest by chance. If that is all that was found, every row is compared.
    return _pairs(given.where(_digest(columns).isin(values)), columns) or _pairs(given, columns)


def identifying_columns(rows: DataFrame) -> list[list[str]]:
    """The smallest sets of columns of which no two different rows share all values; each set and the list are sorted.

    Identical rows count as one, and NULL equals NULL. A table with one row or none is identified by any column.
    """
    spark, path, names = rows.sparkSession, scratch_dir(rows.sparkSession, "row-digests"), sorted(rows.columns)
    rows.select(_digests(names).alias("digests")).write.parquet(path)
    digests = spark.read.parquet(path)
    count = digests.select(_digest(names)).distinct().count()
    if count < 2:
        return [[name] for name in names]
    enough, ruled_out = 1 - MOST_ERRORS * SKETCH_ERROR, set()
    single = {columns[0]: n / enough for columns, n in _distinct_counts(digests.select("digests.*"), [(name,) for name in names]).items()}
    for size in range(1, len(names) + 1):
        candidates = [columns for columns in combinations(names, size) if prod(single[c] for c in columns) >= count]
        candidates = [columns for columns in candidates if not any(agreed.issuperset(columns) for agreed in ruled_out)]
        found = []
        for columns, n in _distinct_counts(digests.select("digests.*"), candidates).items():
            if n >= enough * count and not any(agreed.issuperset(columns) for agreed in ruled_out):
                agreements = _agreements(rows, digests, columns)
                ruled_out.update(agreements)
                if not agreements:
                    found.append(list(columns))
        if found:
            return found
    return []
