"""Backtest of failure warnings: how early a model warns of failures in vehicles it never saw.

Laps of one vehicle resemble each other, so a split by rows flatters a model. Here whole vehicles are held out:
each is in one fold, and its laps are scored by a model fitted on the other folds alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import hash_uniform
from pitlane.operators import ml
from pitlane.specs import TrainingConfig

FOLDS = 5
WARN_ABOVE = 0.5


def vehicle_folds(laps: DataFrame, *, folds: int = FOLDS, seed: int = 42, buckets: int = 1024) -> DataFrame:
    """One row per vehicle with its fold; the folds' vehicle counts differ by at most one.

    Vehicles are dealt out in the order of a hash of their id. The hash is cut into ``buckets`` ranges, so a small
    table of range totals gives each vehicle's place and only the vehicles of one range are sorted together.
    """
    drawn = laps.select("vehicle_id").distinct().withColumn("__h", hash_uniform(seed, "vehicle_id", salt="fold"))
    drawn = drawn.withColumn("__bucket", F.floor(F.col("__h") * buckets))
    before = F.sum("count").over(Window.orderBy("__bucket")) - F.col("count")
    starts = drawn.groupBy("__bucket").count().select("__bucket", before.alias("__before"))
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy("__h", "vehicle_id")) - 1
    return drawn.withColumn("__place", place).join(starts, "__bucket").select(
        "vehicle_id", ((F.col("__before") + F.col("__place")) % folds).cast("int").alias("fold"))


def with_folds(laps: DataFrame, *, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """The laps with the ``fold`` of their vehicle."""
    dealt = vehicle_folds(laps, folds=folds, seed=seed).withColumnRenamed("vehicle_id", "__vehicle")
    return laps.join(dealt, F.col("vehicle_id").eqNullSafe(F.col("__vehicle"))).drop("__vehicle")


def score_unseen_vehicles(laps: DataFrame, label: str, config: TrainingConfig, features: Sequence[str], *,
                          folds: int = FOLDS) -> DataFrame:
    """Laps of ``with_folds`` with their ``probability`` of class 1, from models that saw no lap of the same fold.

    Where the other folds hold one class only, the probability is that class (0 where they hold no rows).
    """
    held = {(r["fold"], r[label]) for r in laps.select("fold", label).distinct().collect()}

    def scored(fold: int) -> DataFrame:
        unseen = laps.where(F.col("fold") == fold)
        classes = {int(c) for f, c in held if f != fold and c is not None}
        if len(classes) < 2:
            return unseen.withColumn("probability", F.lit(float(max(classes, default=0))))
        model, _ = ml.fit_pipeline(laps.where((F.col("fold") != fold) & F.col(label).isNotNull()), label, config, features)
        out = model.transform(unseen)
        return out.select(*laps.columns, ml.probability_of_one(out).alias("probability"))

    # The fits are independent jobs, so the scheduler can run their tasks side by side.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(scored, range(folds)))


def failure_warnings(scored: DataFrame, *, warn_above: float = WARN_ABOVE) -> DataFrame:
    """Per vehicle its first failing lap, the first lap that warns, and the laps between warning and failure.

    ``failed_component`` and ``failure_lap`` are those of the first failing lap. A vehicle that never fails has
    'none' and nulls; one without a warning has no ``warned_from`` and no ``lead_laps``.
    """
    failing = F.when(F.col("dnf_flag") == 1, F.struct("lap", "failed_component", "failure_lap"))
    found = scored.groupBy("vehicle_id", "fold").agg(
        F.count_distinct("lap").alias("laps"), F.min(failing).alias("first"),
        F.min(F.when(F.col("probability") > warn_above, F.col("lap"))).alias("warned_from"))
    return found.select(
        "vehicle_id", "fold", "laps", F.coalesce("first.failed_component", F.lit("none")).alias("failed_component"),
        F.col("first.lap").alias("failing_from"), F.col("first.failure_lap").alias("failure_lap"), "warned_from",
        (F.col("first.failure_lap") - F.col("warned_from")).alias("lead_laps"))
