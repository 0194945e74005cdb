"""Reading source tables: files, catalog tables and JDBC databases.

A :class:`Source` names where a table is read from. ``scan_table`` reads every
row and column; ``scan_query`` reads the result of a query that the source
evaluates. JDBC reads are parallel only when they are split on a numeric
column, so both take range options; file and catalog scans are split by Spark
into file ranges on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeSplit:
    """Split a read on a numeric column into ``num_partitions`` strides between two bounds.

    The bounds set only the stride: rows outside them, and rows whose column is
    NULL, are still read (by the first and last ranges).
    """

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int

    def predicates(self) -> list[Column]:
        """One predicate per range; together they select every row exactly once."""
        n = self.partitions()
        if n == 1:
            return [F.lit(True)]
        stride = self.stride()
        col = F.col(self.column)
        bounds = [self.lower_bound + i * stride for i in range(1, n)]
        preds: list[Column] = [(col < F.lit(bounds[0])) | col.isNull()]
        for lo, hi in zip(bounds, bounds[1:]):
            preds.append((col >= F.lit(lo)) & (col < F.lit(hi)))
        preds.append(col >= F.lit(bounds[-1]))
        return preds

    def stride(self) -> int:
        """Width of a range: upper/n - lower/n with integer division toward zero, as the JDBC reader computes it."""
        n = self.partitions()

        def toward_zero(a: int, b: int) -> int:
            q = abs(a) // abs(b)
            return q if (a >= 0) == (b > 0) else -q

        return toward_zero(self.upper_bound, n) - toward_zero(self.lower_bound, n)

    def partitions(self) -> int:
        """The number of ranges, as the JDBC reader counts them."""
        if self.upper_bound <= self.lower_bound:
            return 1
        return max(1, min(self.num_partitions, self.upper_bound - self.lower_bound))

    def range_index(self) -> Column:
        """The 0-based range of each row, matching :meth:`predicates`."""
        n = self.partitions()
        if n == 1:
            return F.lit(0)
        stride = self.stride()
        col = F.col(self.column)
        raw = F.floor((col - F.lit(self.lower_bound)) / F.lit(stride)).cast("int")
        return F.when(col.isNull(), 0).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1)))

    def jdbc_options(self) -> dict[str, str]:
        return {
            "partitionColumn": self.column,
            "lowerBound": str(self.lower_bound),
            "upperBound": str(self.upper_bound),
            "numPartitions": str(self.num_partitions),
        }


@dataclass(frozen=True)
class Source:
    """Where a source table is read from.

    ``kind`` is 'files' (``location`` is a path and ``format`` a Spark format),
    'catalog' (``location`` is a table name) or 'jdbc' (``location`` is the
    table, ``options`` holds url, user, password and other reader options).
    """

    kind: str
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def files(path: str, format: str = "parquet", **options: str) -> "Source":
        return Source("files", path, format, dict(options))

    @staticmethod
    def catalog(table: str) -> "Source":
        return Source("catalog", table)

    @staticmethod
    def jdbc(url: str, table: str, **options: str) -> "Source":
        return Source("jdbc", table, "jdbc", {"url": url, **options})


def scan_table(spark: SparkSession, source: Source, split: RangeSplit | None = None) -> DataFrame:
    """Every row and column of a source table, as it stands."""
    if source.kind == "files":
        return spark.read.format(source.format).options(**source.options).load(source.location)
    if source.kind == "catalog":
        return spark.table(source.location)
    if source.kind == "jdbc":
        reader = spark.read.format("jdbc").options(**source.options).option("dbtable", source.location)
        if split is not None:
            reader = reader.options(**split.jdbc_options())
        return reader.load()
    raise ValueError(f"unknown source kind {source.kind!r}")


def scan_query(spark: SparkSession, source: Source, sql: str, split: RangeSplit | None = None) -> DataFrame:
    """The result of a SQL query that the source evaluates; ``{source}`` stands for the table in it.

    For JDBC the query runs in the database as a derived table, split into
    parallel ranges when ``split`` is given. For files and catalog tables Spark
    evaluates it, with its filter pushed into the scan, and reads file ranges in
    parallel as it is; ``split`` is not needed there.
    """
    if source.kind == "jdbc":
        query = sql.replace("{source}", source.location)
        reader = spark.read.format("jdbc").options(**source.options).option("dbtable", f"({query}) extract_q")
        if split is not None:
            reader = reader.options(**split.jdbc_options())
        return reader.load()
    return spark.sql(sql, source=scan_table(spark, source))


def extract_in_ranges(frame: DataFrame, split: RangeSplit) -> DataFrame:
    """Read a frame once and lay it out by the split's ranges, every row once.

    Each row's range comes from the same stride rule as the JDBC reader's
    (rows below the lower bound or with a NULL value fall in the first range,
    rows above the upper bound in the last), computed arithmetically. Adaptive
    execution divides a range that holds much more than the others, so bounds
    that the data has outgrown do not leave most rows to one task. The source is
    scanned once, with its filters pushed down, however many ranges there are.
    """
    return frame.withColumn("_range", split.range_index()).hint("rebalance", "_range").drop("_range")


def range_split_for(frame: DataFrame, column: str, num_partitions: int) -> RangeSplit:
    """A split of ``column`` into ranges between its current minimum and maximum (one small aggregate)."""
    row = frame.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo = int(row["lo"]) if row["lo"] is not None else 0
    hi = int(row["hi"]) + 1 if row["hi"] is not None else 1
    return RangeSplit(column, lo, hi, num_partitions)


def table_reader(spark: SparkSession, sources: Mapping[str, Source]) -> Callable[[str], DataFrame]:
    """A lookup of source tables by name; an unknown name raises KeyError."""

    def read(name: str) -> DataFrame:
        if name not in sources:
            raise KeyError(f"no source table {name!r}")
        return scan_table(spark, sources[name])

    return read


def given_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
