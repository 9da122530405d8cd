"""A keyed table published in versions.

Each publish writes the whole table to a new folder ``version=<n>``. Spark
writes a ``_SUCCESS`` marker when a write commits, and readers take the
highest version that has one, so nobody sees a half-written table. Writers
never overwrite a version: two writers racing for one number make one fail.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import exists, list_dir

SNAPSHOT_COLUMNS = ("vehicle_id", "lap", "dnf_score", "status", "updated_at")
SNAPSHOT_SCHEMA = "vehicle_id string, lap int, dnf_score double, status string, updated_at timestamp"


def _folders(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """(version, attempt, name) of every version folder, finished or not."""
    found = (re.fullmatch(r"version=(\d+)(?:-(\d+))?", name) for name in list_dir(spark, root))
    return sorted((int(m[1]), int(m[2] or 0), m[0]) for m in found if m)


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    return {version: f"{root}/{name}" for version, _, name in _folders(spark, root)
            if exists(spark, f"{root}/{name}/_SUCCESS")}


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers, ascending."""
    return sorted(_committed(spark, root))


def read_latest(spark: SparkSession, root: str, initial: DataFrame | None = None) -> DataFrame | None:
    """The newest committed version, else ``initial``."""
    done = _committed(spark, root)
    return spark.read.parquet(done[max(done)]) if done else initial


def publish(spark: SparkSession, df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as the next version (or the given one) and return its path.

    A folder that a broken write left behind stays as it is: the next version
    counts on from it, and a given version is written beside it.
    """
    there = _folders(spark, root)
    if version is None:
        version = there[-1][0] + 1 if there else 1
    elif version in _committed(spark, root):
        raise FileExistsError(f"version {version} of {root} is already published")
    attempts = [attempt for v, attempt, _ in there if v == version]
    path = f"{root}/version={version:08d}" + (f"-{attempts[-1] + 1}" if attempts else "")
    df.write.mode("errorifexists").parquet(path)
    return path


def upsert(stored: DataFrame, new: DataFrame, key: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """New rows replace stored rows of the same key; other stored rows stay as they are."""
    key = list(key)
    cols = list(new.columns)
    kept = stored.select(*cols).join(new.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(new.select(*cols))


def newer_wins(stored: DataFrame, candidates: DataFrame, key: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """Per key keep the row with the highest lap, then the latest ``updated_at``.

    Used when a lower lap must never replace a higher one; candidates should
    already be one row per key.
    """
    key = list(key)
    # On a full tie the stored row stays.
    both = stored.select(*SNAPSHOT_COLUMNS).withColumn("__src", F.lit(1)).unionByName(
        candidates.select(*SNAPSHOT_COLUMNS).withColumn("__src", F.lit(0)))
    order = F.struct(F.col("lap"), F.col("updated_at"), F.col("__src"))
    best = both.groupBy(*key).agg(F.max_by(F.struct(*[c for c in SNAPSHOT_COLUMNS if c not in key]), order).alias("b"))
    return best.select(*key, *[F.col("b")[c].alias(c) for c in SNAPSHOT_COLUMNS if c not in key])
