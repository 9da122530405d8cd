"""Each view against reference SQL run by DuckDB over the same Parquet files."""

import pytest

from pitlane.plans import report_jobs, score_jobs, wear_jobs
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (report_jobs.ordered_laps, report_jobs.ORDERED_LAPS_SQL),
    (report_jobs.vehicle_list, report_jobs.VEHICLE_LIST_SQL),
    (report_jobs.top_vehicles, report_jobs.TOP_VEHICLES_SQL),
    (report_jobs.vehicle_laps, report_jobs.VEHICLE_LAPS_SQL),
    (report_jobs.laps_up_to, report_jobs.LAPS_UP_TO_SQL),
    (report_jobs.lap_metric_series, report_jobs.LAP_METRIC_SERIES_SQL),
    (report_jobs.vehicle_summary, report_jobs.VEHICLE_SUMMARY_SQL),
    (report_jobs.dataset_summary, report_jobs.DATASET_SUMMARY_SQL),
    (report_jobs.lap_coverage, report_jobs.LAP_COVERAGE_SQL),
    (report_jobs.label_summary, report_jobs.LABEL_SUMMARY_SQL),
    (report_jobs.failure_breakdown, report_jobs.FAILURE_BREAKDOWN_SQL),
    (score_jobs.risk_band, score_jobs.RISK_BAND_SQL),
    (score_jobs.riskiest_component, score_jobs.RISKIEST_COMPONENT_SQL),
    (score_jobs.latest_prediction, score_jobs.LATEST_PREDICTION_SQL),
    (score_jobs.component_alerts, score_jobs.COMPONENT_ALERTS_SQL),
    (score_jobs.latest_score_snapshot, score_jobs.LATEST_SCORE_SNAPSHOT_SQL),
    (score_jobs.classification_metrics, score_jobs.CLASSIFICATION_METRICS_SQL),
    (score_jobs.roc_auc, score_jobs.ROC_AUC_SQL),
    (wear_jobs.feature_bounds, wear_jobs.FEATURE_BOUNDS_SQL),
    (wear_jobs.component_stress, wear_jobs.COMPONENT_STRESS_SQL),
    (wear_jobs.wear_scores, wear_jobs.WEAR_SCORES_SQL),
    (wear_jobs.wear_scores_by_vehicle, wear_jobs.WEAR_SCORES_BY_VEHICLE_SQL),
    (wear_jobs.wear_scores_vehicle_replay, wear_jobs.WEAR_SCORES_VEHICLE_REPLAY_SQL),
    (wear_jobs.wear_scores_fleet_replay, wear_jobs.WEAR_SCORES_FLEET_REPLAY_SQL),
    (wear_jobs.latest_wear, wear_jobs.LATEST_WEAR_SQL),
    (wear_jobs.most_worn_component, wear_jobs.MOST_WORN_COMPONENT_SQL),
    (wear_jobs.wear_trend, wear_jobs.WEAR_TREND_SQL),
    (wear_jobs.component_series, wear_jobs.COMPONENT_SERIES_SQL),
    (wear_jobs.relative_lap, wear_jobs.RELATIVE_LAP_SQL),
]

ORDERED = {"ordered_laps", "vehicle_list", "top_vehicles"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert_same_rows(got, want, ordered=job.__name__ in ORDERED)


from pitlane.plans import lap_jobs

LAP_CASES = [
    (lap_jobs.conform_lap_markers, lap_jobs.CONFORM_LAP_MARKERS_SQL),
    (lap_jobs.lap_windows, lap_jobs.LAP_WINDOWS_SQL),
    (lap_jobs.join_weather, lap_jobs.JOIN_WEATHER_SQL),
    (lap_jobs.dnf_label, lap_jobs.DNF_LABEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", LAP_CASES, ids=[c[0].__name__ for c in LAP_CASES])
def test_lap_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql))
