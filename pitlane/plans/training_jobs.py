"""Training-set jobs: failure plans, healthy laps, labels and drift for the
vehicles of the labelled per-lap table (``labelled_laps``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import training_data as td
from pitlane.plans import ingest_jobs
from pitlane.plans.common import read
from pitlane.sources.tables import fit_to_row_count, union_tables

# Rows of a sized training set for each stored lap.
TRAINING_GROWTH = 1.25


def _laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labelled_laps")


def sample_failure_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: lap count, and whether, where and when it fails (seed 42)."""
    return td.sample_failure_plan(_laps(spark, data_dir).select("vehicle_id"))


def baseline_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Healthy per-lap features for each vehicle's planned laps."""
    return td.baseline_laps(td.sample_failure_plan(_laps(spark, data_dir).select("vehicle_id")))


def _stored_failures(laps: DataFrame) -> DataFrame:
    return (laps.where(F.col("failure_lap").isNotNull())
            .select("vehicle_id", "failure_component", "failure_lap").distinct())


def label_failure_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every stored lap from the failures the table records."""
    laps = _laps(spark, data_dir)
    labelled = td.label_failure_horizon(laps.select("vehicle_id", "lap"), _stored_failures(laps))
    return labelled.select("vehicle_id", "lap", "failure_component", "failure_lap", "progress", "STATUS",
                           "dnf_flag", "failed_component")


def inject_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored laps shifted by their failure progress, by component."""
    laps = _laps(spark, data_dir)
    columns = laps.columns
    progress = td.label_failure_horizon(laps.select("vehicle_id", "lap"), _stored_failures(laps)).select(
        "vehicle_id", "lap", F.col("progress").alias("__progress"),
        F.col("failure_component").alias("__component")).distinct()
    joined = laps.join(progress, ["vehicle_id", "lap"], "left")
    return td.inject_degradation(joined, progress_col="__progress", component_col="__component").select(*columns)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """A labelled training set for the table's vehicles: plan, healthy laps, labels, drift."""
    laps = _laps(spark, data_dir)
    return td.build_training_set(laps.select("vehicle_id"), columns=laps.columns)


def expand_laps_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long readings (100 samples per lap, nine signals) for every stored
    lap, drifting with the lap's failure progress."""
    laps = _laps(spark, data_dir)
    labelled = td.label_failure_horizon(laps.select("vehicle_id", "lap").distinct(), _stored_failures(laps))
    return td.expand_laps_to_samples(labelled)


def combined_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lap features from every origin as one table: stored labelled laps, ingested races and uploads.

    Columns that an origin lacks are null for its rows; types that differ are widened.
    """
    origins = {"stored": _laps(spark, data_dir), "race": ingest_jobs.lap_features(spark, data_dir),
               "upload": ingest_jobs.upload_lap_features(spark, data_dir)}
    return union_tables([laps.withColumn("origin", F.lit(name)) for name, laps in origins.items()])


def sized_training_set(spark: SparkSession, data_dir: str, growth: float = TRAINING_GROWTH) -> DataFrame:
    """The stored laps and generated ones, together exactly ``growth`` times as many as are stored.

    Generated laps belong to new vehicles, named after stored ones, and come in the order of vehicle and lap. A
    growth below one keeps the first stored laps in that order.
    """
    laps = _laps(spark, data_dir)
    vehicles = laps.select(F.concat(F.lit("NEW-"), "vehicle_id").alias("vehicle_id")).distinct()
    return fit_to_row_count(laps, td.build_training_set(vehicles, columns=laps.columns), round(growth * laps.count()),
                            ["vehicle_id", "lap"])


COMBINED_LAPS_SQL = f"""
SELECT *, 'stored' AS origin FROM labelled_laps
UNION ALL BY NAME SELECT *, 'race' AS origin FROM ({ingest_jobs.LAP_FEATURES_SQL})
UNION ALL BY NAME SELECT *, 'upload' AS origin FROM ({ingest_jobs.UPLOAD_LAP_FEATURES_SQL})
"""

# Reference SQL (DuckDB dialect) for the deterministic label and drift jobs.
_FAILURES_SQL = """
f AS (SELECT DISTINCT vehicle_id, failure_component AS comp, failure_lap AS flap FROM labelled_laps
      WHERE failure_lap IS NOT NULL),
lab AS (
  SELECT l.vehicle_id, l.lap, f.comp, f.flap,
         f.flap IS NOT NULL AND l.lap >= f.flap - 3 AS failing,
         least(1.0, greatest(0.0, (l.lap - f.flap + 3) / 3.0)) AS p
  FROM (SELECT vehicle_id, lap FROM labelled_laps) l LEFT JOIN f USING (vehicle_id))
"""
LABEL_FAILURE_HORIZON_SQL = "WITH " + _FAILURES_SQL + """
SELECT vehicle_id, lap, CASE WHEN failing THEN comp END AS failure_component,
       CASE WHEN failing THEN flap END AS failure_lap, CASE WHEN failing THEN p ELSE 0.0 END AS progress,
       CASE WHEN failing THEN 'DNF' ELSE 'FINISHED' END AS STATUS, CASE WHEN failing THEN 1 ELSE 0 END AS dnf_flag,
       CASE WHEN failing THEN comp ELSE 'none' END AS failed_component
FROM lab
"""
INJECT_DEGRADATION_SQL = "WITH " + _FAILURES_SQL + """,
pl AS (SELECT DISTINCT vehicle_id, lap, CASE WHEN failing THEN p ELSE 0.0 END AS p,
                       CASE WHEN failing THEN comp END AS comp FROM lab),
j AS (SELECT t.*, coalesce(pl.p, 0.0) AS pp, pl.comp AS cc FROM labelled_laps t
      LEFT JOIN pl USING (vehicle_id, lap))
SELECT * EXCLUDE (pp, cc) REPLACE (
  CASE WHEN pp > 0 AND speed_mean IS NOT NULL AND cc = 'engine' THEN greatest(20.0, speed_mean * (1.0 - 0.4 * pp))
       WHEN pp > 0 AND speed_mean IS NOT NULL AND cc = 'gearbox' THEN speed_mean * (1.0 - 0.3 * pp)
       WHEN pp > 0 AND speed_mean IS NOT NULL AND cc = 'tires' THEN speed_mean * (1.0 - 0.2 * pp)
       ELSE speed_mean END AS speed_mean,
  CASE WHEN pp > 0 AND nmot_mean IS NOT NULL AND cc = 'engine' THEN greatest(1000.0, nmot_mean * (1.0 - 0.5 * pp))
       ELSE nmot_mean END AS nmot_mean,
  CASE WHEN pp > 0 AND gear_mean IS NOT NULL AND cc = 'gearbox' THEN least(6.0, greatest(1.0, gear_mean - 2.0 * pp))
       ELSE gear_mean END AS gear_mean,
  CASE WHEN pp > 0 AND accx_can_std IS NOT NULL AND cc = 'gearbox' THEN accx_can_std + 1.5 * pp
       ELSE accx_can_std END AS accx_can_std,
  CASE WHEN pp > 0 AND pbrake_f_mean IS NOT NULL AND cc = 'brakes' THEN greatest(10.0, pbrake_f_mean * (1.0 - 0.6 * pp))
       ELSE pbrake_f_mean END AS pbrake_f_mean,
  CASE WHEN pp > 0 AND pbrake_r_mean IS NOT NULL AND cc = 'brakes' THEN greatest(10.0, pbrake_r_mean * (1.0 - 0.6 * pp))
       ELSE pbrake_r_mean END AS pbrake_r_mean,
  CASE WHEN pp > 0 AND Steering_Angle_std IS NOT NULL AND cc = 'tires' THEN Steering_Angle_std + 15.0 * pp
       ELSE Steering_Angle_std END AS Steering_Angle_std)
FROM j
"""
