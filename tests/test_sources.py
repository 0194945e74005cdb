"""Source reads: range splits cover every row once, catalog and file sources, source queries."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from lakeloader.sources.tables import RangeSplit, Source, extract_in_ranges, range_split_for, scan_query, scan_table


@pytest.fixture
def numbers(spark):
    rows = [(i,) for i in range(-50, 1200, 7)] + [(None,), (None,), (5,), (5,)]
    return spark.createDataFrame(rows, "txn_id long")


@pytest.mark.parametrize("parts", [1, 3, 16, 64])
def test_ranges_cover_every_row_exactly_once(numbers, parts):
    split = RangeSplit("txn_id", 0, 1000, parts)
    hits = reduce(lambda a, b: a + b, [F.when(p, 1).otherwise(0) for p in split.predicates()])
    assert numbers.where(hits != 1).count() == 0
    index = reduce(lambda a, b: a.when(b[1], b[0]), enumerate(split.predicates()), F)
    assert numbers.where(index != split.range_index()).count() == 0
    laid_out = extract_in_ranges(numbers, split)
    assert sorted(map(repr, laid_out.collect())) == sorted(map(repr, numbers.collect()))


def test_range_count_follows_the_bounds():
    assert len(RangeSplit("x", 0, 1000, 16).predicates()) == 16
    assert len(RangeSplit("x", 0, 5, 16).predicates()) == 5
    assert len(RangeSplit("x", 7, 7, 4).predicates()) == 1
    assert RangeSplit("x", 1, 9, 4).jdbc_options() == {
        "partitionColumn": "x", "lowerBound": "1", "upperBound": "9", "numPartitions": "4",
    }


def test_split_from_current_bounds(numbers):
    split = range_split_for(numbers, "txn_id", 8)
    assert (split.lower_bound, split.upper_bound, split.num_partitions) == (-50, 1197, 8)


def test_catalog_and_file_sources(spark, tmp_path, numbers):
    numbers.createOrReplaceTempView("numbers_view")
    assert scan_table(spark, Source.catalog("numbers_view")).count() == numbers.count()
    path = str(tmp_path / "numbers_csv")
    numbers.withColumn("tag", F.lit("x")).write.option("header", "true").csv(path)
    csv = scan_table(spark, Source.files(path, "csv", header="true"))
    assert csv.count() == numbers.count()


def test_source_query_on_files_in_ranges(spark, tmp_path, numbers):
    path = str(tmp_path / "numbers")
    numbers.write.parquet(path)
    sql = "SELECT * FROM {source} WHERE txn_id >= 100 OR txn_id IS NULL"
    plain = scan_query(spark, Source.files(path), sql)
    ranged = extract_in_ranges(plain, RangeSplit("txn_id", 0, 1200, 6))
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, ranged.collect()))
    assert plain.where("txn_id IS NULL").count() == 2


def test_stride_matches_integer_division_toward_zero():
    assert RangeSplit("x", -50, 1197, 8).stride() == 149 - (-6)
    assert RangeSplit("x", 100_000_000, 100_500_000, 16).stride() == 31_250


def test_rows_beyond_the_upper_bound_are_shared_between_tasks(spark, tmp_path):
    path = str(tmp_path / "outgrown")
    spark.range(0, 200_000, 1, 8).selectExpr("id AS txn_id", "uuid() AS note").write.parquet(path)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        extract_in_ranges(spark.read.parquet(path), RangeSplit("txn_id", 0, 1_000, 4)).write.parquet(f"{path}-laid-out")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = spark.read.parquet(f"{path}-laid-out").where("txn_id >= 1000").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and sum(r["count"] for r in files) == 199_000
