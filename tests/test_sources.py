"""Readers and writers: round trips through Parquet and CSV, feeds, sizing."""

import pytest
from pyspark.sql import functions as F

from pitlane.sources import tables
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("name", ["scored_laps", "labelled_laps"])
@pytest.mark.parametrize("suffix", ["", ".csv"])
def test_round_trip(spark, odd, tmp_path, name, suffix):
    df = spark.read.parquet(f"{odd}/{name}.parquet")
    path = str(tmp_path / f"{name}{suffix}")
    tables.write_table(df, path)
    if suffix == ".csv":
        back = spark.read.option("header", True).schema(df.schema).option(
            "timestampFormat", tables.CSV_TIMESTAMP_FORMAT).options(**tables.KEEP_SPACES).csv(path)
    else:
        back = tables.read_table(spark, path)
    assert_same_rows(spark_rows(back), spark_rows(df), tol=0.0)


def test_unknown_format_is_an_error(spark, odd, tmp_path):
    df = spark.read.parquet(f"{odd}/labelled_laps.parquet")
    with pytest.raises(ValueError):
        tables.write_table(df, str(tmp_path / "x"), fmt="feather")


def test_time_column_detection(spark):
    df = spark.createDataFrame([("V", 1, "2025-06-06T10:00:01Z")], "vehicle_id string, lap int, Logged_Time string")
    assert tables.detect_time_column(df, "meta_time") == "Logged_Time"
    assert tables.detect_time_column(df, "meta_time", long_format=False) is None
    parsed = tables.as_timestamp(df, "Logged_Time").collect()[0].Logged_Time
    assert (parsed.hour, parsed.second) == (10, 1)


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1,)], "lap int")
    with pytest.raises(tables.MissingColumnsError, match="vehicle_id, timestamp"):
        tables.require_columns(df, ["vehicle_id", "lap", "timestamp"], "markers")


def test_union_and_fit_to_row_count(spark):
    a = spark.createDataFrame([("A", i) for i in range(5)], "vehicle_id string, lap int")
    b = spark.createDataFrame([("B", i, 1.0) for i in range(5)], "vehicle_id string, lap int, speed double")
    u = tables.union_tables([a, b])
    assert u.count() == 10 and "speed" in u.columns
    assert tables.fit_to_row_count(u, b, 7, ["vehicle_id", "lap"]).count() == 7
    grown = tables.fit_to_row_count(a, b, 8, ["vehicle_id", "lap"])
    assert grown.count() == 8 and grown.where(F.col("vehicle_id") == "B").count() == 3
    with pytest.raises(ValueError):
        tables.fit_to_row_count(a, b, 20, ["vehicle_id", "lap"])


def test_union_widens_types_that_differ(spark):
    a = spark.createDataFrame([(1, "x", 2)], "lap int, id string, n int")
    b = spark.createDataFrame([(2.5, 7, 3)], "lap double, id int, more bigint")
    got = tables.union_tables([a, b])
    assert got.dtypes == [("lap", "double"), ("id", "string"), ("n", "int"), ("more", "bigint")]
    assert [tuple(r) for r in got.collect()] == [(1.0, "x", 2, None), (2.5, "7", None, 3)]


def test_first_rows_with_ties_and_copies(spark):
    df = spark.range(1000).selectExpr("cast(id % 3 as int) as k", "cast(id % 50 as int) as v").repartition(7)
    for n in (0, 1, 333, 334, 700, 1000, 2000):
        got = tables.first_rows(df, n, ["k"]).groupBy("k").count().orderBy("k").collect()
        want = [min(334, n), min(333, max(0, n - 334)), min(333, max(0, n - 667))]
        assert [r["count"] for r in got] == [w for w in want if w]
