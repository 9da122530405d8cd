"""Dashboard views of the stored per-lap table (``labelled_laps``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import reports
from pitlane.plans.common import read

DEFAULT_VEHICLE = "TV-0000001"
REPLAY_MAX_LAP = 20


def ordered_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-lap table ordered by vehicle and lap."""
    return reports.ordered_laps(read(spark, data_dir, "labelled_laps"))


def vehicle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicle ids, sorted."""
    return reports.vehicle_list(read(spark, data_dir, "labelled_laps"))


def top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vehicles with the most recorded laps."""
    return reports.top_vehicles(read(spark, data_dir, "labelled_laps"))


def vehicle_laps(spark: SparkSession, data_dir: str, vehicle_id: str = DEFAULT_VEHICLE) -> DataFrame:
    """All stored laps of one vehicle in lap order."""
    return reports.vehicle_laps(read(spark, data_dir, "labelled_laps"), vehicle_id)


def laps_up_to(spark: SparkSession, data_dir: str, max_lap: int = REPLAY_MAX_LAP) -> DataFrame:
    """Stored laps up to and including a lap cut-off."""
    return reports.laps_up_to(read(spark, data_dir, "labelled_laps"), max_lap)


def lap_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lap chart series of speed, acceleration, front brake and RPM."""
    return reports.lap_metric_series(read(spark, data_dir, "labelled_laps"))


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps recorded, average speed, DNF flag, lap range and race status per vehicle."""
    return reports.vehicle_summary(read(spark, data_dir, "labelled_laps"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and lap range of the per-lap table."""
    return reports.dataset_summary(read(spark, data_dir, "labelled_laps"))


def lap_coverage(spark: SparkSession, data_dir: str, max_lap: int = REPLAY_MAX_LAP) -> DataFrame:
    """Per vehicle, how many laps a replay has shown up to a cut-off."""
    return reports.lap_coverage(read(spark, data_dir, "labelled_laps"), max_lap)


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, vehicles, DNF vehicles and finishing vehicles of the training set."""
    return reports.label_summary(read(spark, data_dir, "labelled_laps"))


def failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct failing vehicles per failed component."""
    return reports.failure_breakdown(read(spark, data_dir, "labelled_laps"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each view returns; the tests compare the jobs with it.
ORDERED_LAPS_SQL = "SELECT * FROM labelled_laps ORDER BY vehicle_id, lap"
VEHICLE_LIST_SQL = "SELECT DISTINCT vehicle_id FROM labelled_laps ORDER BY vehicle_id"
TOP_VEHICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY laps DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, laps
FROM (SELECT vehicle_id, count(lap) AS laps FROM labelled_laps GROUP BY vehicle_id)
ORDER BY laps DESC, vehicle_id LIMIT 5
"""
VEHICLE_LAPS_SQL = "SELECT * FROM labelled_laps WHERE vehicle_id = 'TV-0000001' ORDER BY lap"
LAPS_UP_TO_SQL = "SELECT * FROM labelled_laps WHERE lap <= 20"
LAP_METRIC_SERIES_SQL = """
SELECT vehicle_id, lap, metric, coalesce(value, 0.0) AS value FROM (
  SELECT vehicle_id, lap, 'speed_mean' AS metric, speed_mean AS value FROM labelled_laps
  UNION ALL SELECT vehicle_id, lap, 'accx_can_mean', accx_can_mean FROM labelled_laps
  UNION ALL SELECT vehicle_id, lap, 'pbrake_f_max', pbrake_f_max FROM labelled_laps
  UNION ALL SELECT vehicle_id, lap, 'nmot_mean', nmot_mean FROM labelled_laps)
"""
VEHICLE_SUMMARY_SQL = """
SELECT vehicle_id, count(DISTINCT lap) AS laps_recorded, avg(speed_mean) AS avg_speed,
       CAST(max(dnf_flag) AS INTEGER) AS dnf_flag, min(lap) AS min_lap, max(lap) AS max_lap,
       CASE WHEN max(dnf_flag) = 1 THEN 'DNF' ELSE 'FINISHED' END AS race_status
FROM labelled_laps GROUP BY vehicle_id
"""
DATASET_SUMMARY_SQL = "SELECT count(*) AS total_laps, min(lap) AS min_lap, max(lap) AS max_lap FROM labelled_laps"
LAP_COVERAGE_SQL = """
SELECT vehicle_id, count(*) AS rows, count(DISTINCT lap) AS distinct_laps, min(lap) AS min_lap, max(lap) AS max_lap
FROM labelled_laps WHERE lap <= 20 GROUP BY vehicle_id
"""
LABEL_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT CASE WHEN dnf_flag = 1 THEN vehicle_id END) AS dnf_vehicles,
       count(DISTINCT CASE WHEN dnf_flag = 0 THEN vehicle_id END) AS finishing_vehicles
FROM labelled_laps
"""
FAILURE_BREAKDOWN_SQL = """
SELECT failed_component, count(DISTINCT vehicle_id) AS vehicles FROM labelled_laps
WHERE failed_component <> 'none' GROUP BY failed_component
"""
