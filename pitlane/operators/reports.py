"""Dashboard and summary views of a per-lap table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import race_status

# Per-lap chart series: speed, longitudinal acceleration, front brake, RPM.
CHART_METRICS = ("speed_mean", "accx_can_mean", "pbrake_f_max", "nmot_mean")


def ordered_laps(laps: DataFrame, vehicle_col: str = "vehicle_id", lap_col: str = "lap") -> DataFrame:
    return laps.orderBy(F.col(vehicle_col).asc_nulls_first(), F.col(lap_col).asc_nulls_last())


def vehicle_list(laps: DataFrame, vehicle_col: str = "vehicle_id") -> DataFrame:
    return laps.select(vehicle_col).distinct().orderBy(F.col(vehicle_col).asc_nulls_first())


def vehicle_laps(laps: DataFrame, vehicle_id: str, vehicle_col: str = "vehicle_id", lap_col: str = "lap") -> DataFrame:
    """One vehicle's rows in lap order; an unknown id gives no rows."""
    return laps.where(F.col(vehicle_col) == F.lit(vehicle_id)).orderBy(F.col(lap_col).asc_nulls_last())


def laps_up_to(laps: DataFrame, max_lap: int, lap_col: str = "lap") -> DataFrame:
    """Rows with ``lap <= max_lap``; the filter reaches the Parquet scan."""
    return laps.where(F.col(lap_col) <= F.lit(max_lap))


def top_vehicles(laps: DataFrame, n: int = 5, vehicle_col: str = "vehicle_id", lap_col: str = "lap") -> DataFrame:
    """The ``n`` vehicles with the most non-null laps; ties go to the smaller id.

    ``orderBy(...).limit(n)`` plans as a top-k that keeps ``n`` rows per task.
    """
    counts = laps.groupBy(vehicle_col).agg(F.count(lap_col).alias("laps"))
    top = counts.orderBy(F.col("laps").desc(), F.col(vehicle_col).asc_nulls_first()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("laps").desc(), F.col(vehicle_col).asc_nulls_first()))
    return top.select(rank.cast("int").alias("rank"), vehicle_col, "laps")


def lap_metric_series(laps: DataFrame, metrics: Sequence[str] = CHART_METRICS,
                      vehicle_col: str = "vehicle_id", lap_col: str = "lap") -> DataFrame:
    """One (vehicle, lap, metric, value) row per lap row and metric; missing shows as 0."""
    present = [m for m in metrics if m in laps.columns]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value"))
                      for m in present])
    return laps.select(vehicle_col, lap_col, F.inline(pairs))


def vehicle_summary(laps: DataFrame, vehicle_col: str = "vehicle_id", lap_col: str = "lap") -> DataFrame:
    """Laps recorded, average speed, DNF flag, lap range and race status per vehicle."""
    speed = F.avg(F.when(~F.isnan("speed_mean"), F.col("speed_mean"))) if "speed_mean" in laps.columns else F.lit(0.0)
    flag = F.max("dnf_flag") if "dnf_flag" in laps.columns else F.lit(0)
    out = laps.groupBy(vehicle_col).agg(
        F.countDistinct(lap_col).alias("laps_recorded"),
        speed.cast("double").alias("avg_speed"),
        flag.cast("int").alias("dnf_flag"),
        F.min(lap_col).alias("min_lap"),
        F.max(lap_col).alias("max_lap"),
    )
    return out.withColumn("race_status", race_status("dnf_flag"))


def dataset_summary(laps: DataFrame, lap_col: str = "lap") -> DataFrame:
    return laps.agg(F.count(F.lit(1)).alias("total_laps"), F.min(lap_col).alias("min_lap"), F.max(lap_col).alias("max_lap"))


def lap_coverage(laps: DataFrame, max_lap: int, vehicle_col: str = "vehicle_id", lap_col: str = "lap") -> DataFrame:
    """Per vehicle, rows, distinct laps and lap range up to a cut-off."""
    return laps_up_to(laps, max_lap, lap_col).groupBy(vehicle_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(lap_col).alias("distinct_laps"),
        F.min(lap_col).alias("min_lap"),
        F.max(lap_col).alias("max_lap"),
    )


def label_summary(laps: DataFrame, vehicle_col: str = "vehicle_id", flag_col: str = "dnf_flag") -> DataFrame:
    """Rows, vehicles, vehicles with a DNF lap, vehicles with a finishing lap."""
    return laps.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(vehicle_col).alias("vehicles"),
        F.countDistinct(F.when(F.col(flag_col) == 1, F.col(vehicle_col))).alias("dnf_vehicles"),
        F.countDistinct(F.when(F.col(flag_col) == 0, F.col(vehicle_col))).alias("finishing_vehicles"),
    )


def failure_breakdown(laps: DataFrame, vehicle_col: str = "vehicle_id", component_col: str = "failed_component") -> DataFrame:
    """Distinct failing vehicles per failed component, ``none`` excluded."""
    return (
        laps.where(F.col(component_col).isNotNull() & (F.col(component_col) != F.lit("none")))
        .groupBy(component_col)
        .agg(F.countDistinct(vehicle_col).alias("vehicles"))
    )
