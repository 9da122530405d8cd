"""Word expressions and working tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import scratch_path

# White space that separates words: space and the controls from tab to carriage return.
SPACE_CONTROLS = "\t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text, an empty array for null: runs of anything but ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[ {SPACE_CONTROLS}]"), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a working table to the shared folder and read it back.

    Later steps then survive lost executors without redoing the work before this point, and several readers
    share it. Meant for narrow tables: ids, hashes and counts.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
