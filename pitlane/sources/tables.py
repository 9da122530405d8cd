"""Reading and writing derived tables.

Parquet is the storage format of every derived table; CSV is an export format
chosen by a ``.csv`` suffix. The raw feeds of a race are read by ``feeds``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.columns import parse_event_time
from pitlane.session import scratch_path

# Microsecond timestamps in CSV output, so a round trip keeps every digit.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Text keeps its outer spaces through CSV: ids such as " TV-1" must survive.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs; the message names all of them."""


def require_columns(df: DataFrame, required: Iterable[str], name: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name} is missing required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, path: str, *, sep: str = ",", columns: Iterable[str] | None = None) -> DataFrame:
    """Read a stored table: Parquet when the path ends in ``.parquet`` (or is a
    folder of Parquet files), otherwise CSV with a header."""
    if path.rstrip("/").endswith(".csv"):
        df = (spark.read.option("header", True).option("sep", sep).option("inferSchema", True)
              .options(**KEEP_SPACES).csv(path))
    else:
        df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def detect_time_column(df: DataFrame, preferred: str | None = "meta_time", *, long_format: bool = True) -> str | None:
    """Pick the time column from the header: the preferred name, then
    ``timestamp``, then ``meta_time``; long input falls back to the first name
    containing "time" in any case."""
    for name in (preferred, "timestamp", "meta_time"):
        if name and name in df.columns:
            return name
    if long_format:
        for name in df.columns:
            if "time" in name.lower():
                return name
    return None


def as_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Make ``column`` a timestamp; text in any of the logger formats is parsed."""
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        return df.withColumn(column, parse_event_time(column))
    if dtype.startswith("timestamp"):
        return df.withColumn(column, F.col(column).cast("timestamp"))
    return df.withColumn(column, F.col(column).cast("timestamp"))


def write_table(df: DataFrame, path: str, *, fmt: str | None = None, partition_by: Iterable[str] | None = None,
                keep_others: bool = False) -> str:
    """Overwrite a table. The format is ``fmt``, else chosen by the suffix:
    CSV with a header for ``.csv``, Parquet otherwise. With ``keep_others``
    only the partitions that ``df`` has rows for are replaced."""
    if fmt is None:
        fmt = "csv" if path.rstrip("/").endswith(".csv") else "parquet"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT).options(**KEEP_SPACES).csv(path)
    else:
        raise ValueError(f"unsupported output format {fmt!r}; use 'parquet' or 'csv'")
    return path


# Numbers from narrow to wide; a column that is whole in one table and a double in another becomes a double.
NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "double")
TIME_TYPES = ("date", "timestamp")


def common_type(types: Iterable[str]) -> str:
    """The narrowest type that holds the values of all: the widest number or time, else text."""
    types = {"double" if t == "float" or t.startswith("decimal") else t for t in types}
    for family in (NUMBER_TYPES, TIME_TYPES):
        if types <= set(family):
            return max(types, key=family.index)
    return types.pop() if len(types) == 1 else "string"


def union_tables(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all by column name. A column missing from one table is null there; one whose types differ gets their common type."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    types: dict[str, list[str]] = {}
    for df in frames:
        for name, dtype in df.dtypes:
            types.setdefault(name, []).append(dtype)
    wanted = {name: common_type(found) for name, found in types.items() if len(set(found)) > 1}
    cast = [df.select(*[F.col(f"`{c}`").cast(wanted[c]).alias(c) if c in wanted else F.col(f"`{c}`") for c in df.columns])
            for df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cast)


def first_rows(df: DataFrame, n: int, order_by: Iterable[str]) -> DataFrame:
    """Exactly the first ``n`` rows by ``order_by`` (all if there are fewer), ties in the order of a hash of the row.

    The rows are sorted by range and written to the working folder. The counts of the ranges tell which one holds the
    last row wanted, so no task gets more than one range.
    """
    order = [*[F.col(c) for c in order_by], F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
    path = scratch_path(df.sparkSession, "ordered-rows")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("__range"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("__line"))
     .write.parquet(path))
    rows, left, last = df.sparkSession.read.parquet(path), n, -1
    for part, size in sorted(tuple(r) for r in rows.groupBy("__range").count().collect()):
        last = part
        if size >= left:
            break
        left -= size
    wanted = (F.col("__range") < last) | ((F.col("__range") == last) & (F.col("__line") < left))
    return rows.where(wanted).drop("__range", "__line")


def fit_to_row_count(df: DataFrame, filler: DataFrame, target_rows: int, order_by: Iterable[str]) -> DataFrame:
    """A table of exactly ``target_rows`` rows: ``df``'s first rows by
    ``order_by`` when it has more, else all of ``df`` plus the first filler
    rows by the same order. Used to size generated sets; it fails when even
    the filler cannot reach the target."""
    order_by = list(order_by)
    need = target_rows - df.count()
    if need <= 0:
        return first_rows(df, target_rows, order_by)
    added = first_rows(filler, need, order_by)
    if added.count() < need:
        raise ValueError(f"filler has fewer than the {need} rows needed to reach {target_rows}")
    return union_tables([df, added])
