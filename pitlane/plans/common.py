"""Table access shared by the jobs.

Every job takes a folder holding one Parquet table per name, such as
``labelled_laps.parquet``, and reads only the tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
