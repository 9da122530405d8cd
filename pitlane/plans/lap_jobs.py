"""Timing and weather jobs: markers, lap windows, weather per lap, DNF labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.functions.columns import dnf_flag
from pitlane.operators import laps
from pitlane.plans.common import read

WEATHER_COLUMNS = ("AIR_TEMP", "SURFACE_TEMP", "HUMIDITY", "PRESSURE", "WIND_SPEED", "WIND_DIRECTION", "RAIN")


def conform_lap_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end markers in the standard marker schema, tagged by kind."""
    return laps.conformed_markers(read(spark, data_dir, "lap_start_marks"), read(spark, data_dir, "lap_end_marks"))


def lap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One time window per vehicle lap with its duration in seconds."""
    return laps.lap_windows(read(spark, data_dir, "lap_start_marks"), read(spark, data_dir, "lap_end_marks"))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lap window with the latest weather observation of its event at or before the lap start."""
    windows = lap_windows(spark, data_dir).drop("lap_duration_s")
    weather = read(spark, data_dir, "weather_obs").select("meta_event", "timestamp", *WEATHER_COLUMNS)
    return laps.join_weather(windows, weather).select(
        *laps.SESSION_KEYS, "lap_number", "lap_start_time", "lap_end_time", "weather_time", *WEATHER_COLUMNS)


def dnf_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 did-not-finish label of every results row."""
    results = read(spark, data_dir, "race_results")
    return results.select("meta_event", "meta_session", "NUMBER", "STATUS", dnf_flag("STATUS").alias("dnf_flag"))


# Reference SQL (DuckDB dialect) stating what each job returns.
CONFORM_LAP_MARKERS_SQL = """
SELECT 'start' AS kind, meta_event, meta_session, vehicle_id, lap AS lap_number, value AS timestamp FROM lap_start_marks
UNION ALL
SELECT 'end', meta_event, meta_session, vehicle_id, lap, value FROM lap_end_marks
"""
LAP_WINDOWS_SQL = """
WITH s AS (SELECT meta_event, meta_session, vehicle_id, lap AS lap_number, min(value) AS lap_start_time
           FROM lap_start_marks WHERE value IS NOT NULL GROUP BY ALL),
     e AS (SELECT meta_event, meta_session, vehicle_id, lap AS lap_number, max(value) AS lap_end_time
           FROM lap_end_marks WHERE value IS NOT NULL GROUP BY ALL)
SELECT meta_event, meta_session, vehicle_id, lap_number, lap_start_time, lap_end_time,
       (epoch_us(lap_end_time) - epoch_us(lap_start_time)) / 1e6 AS lap_duration_s
FROM s JOIN e USING (meta_event, meta_session, vehicle_id, lap_number)
"""
JOIN_WEATHER_SQL = """
WITH s AS (SELECT meta_event, meta_session, vehicle_id, lap AS lap_number, min(value) AS lap_start_time
           FROM lap_start_marks WHERE value IS NOT NULL GROUP BY ALL),
     e AS (SELECT meta_event, meta_session, vehicle_id, lap AS lap_number, max(value) AS lap_end_time
           FROM lap_end_marks WHERE value IS NOT NULL GROUP BY ALL),
     w AS (SELECT * FROM s JOIN e USING (meta_event, meta_session, vehicle_id, lap_number)),
     wx AS (SELECT DISTINCT ON (meta_event, timestamp) * FROM weather_obs)
SELECT w.meta_event, w.meta_session, w.vehicle_id, w.lap_number, w.lap_start_time, w.lap_end_time,
       wx.timestamp AS weather_time, wx.AIR_TEMP, wx.SURFACE_TEMP, wx.HUMIDITY, wx.PRESSURE, wx.WIND_SPEED,
       wx.WIND_DIRECTION, wx.RAIN
FROM w ASOF LEFT JOIN wx ON w.meta_event = wx.meta_event AND w.lap_start_time >= wx.timestamp
"""
DNF_LABEL_SQL = """
SELECT meta_event, meta_session, NUMBER, STATUS, CASE WHEN STATUS = 'DNF' THEN 1 ELSE 0 END AS dnf_flag
FROM race_results
"""
