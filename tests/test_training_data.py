"""Training-set operators: labels, drift, plan and draw laws, repeatability."""

import math

import pytest
from pyspark.sql import functions as F

from pitlane.operators import training_data as td
from pitlane.plans import training_jobs
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (training_jobs.label_failure_horizon, training_jobs.LABEL_FAILURE_HORIZON_SQL),
    (training_jobs.inject_degradation, training_jobs.INJECT_DEGRADATION_SQL),
], ids=["label_failure_horizon", "inject_degradation"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_labels_equal_stored_labels(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored = spark.read.parquet(f"{data_dir}/labelled_laps.parquet")
    cols = ["vehicle_id", "lap", "failure_component", "failure_lap", "STATUS", "dnf_flag", "failed_component"]
    got = spark_rows(training_jobs.label_failure_horizon(spark, data_dir).select(*cols))
    assert_same_rows(got, spark_rows(stored.select(*cols)))


def _vehicles(spark, n):
    # Made-up vehicle ids for distribution checks.
    return spark.range(n).select(F.format_string("TV-%07d", "id").alias("vehicle_id"))


def test_plan_shares(spark):
    plan = td.sample_failure_plan(_vehicles(spark, 20000)).cache()
    v = plan.count()
    failing = plan.where("failing").count()
    assert abs(failing / v - 0.3) <= 3 / math.sqrt(v)
    for r in plan.where("failing").groupBy("failure_component").count().collect():
        assert abs(r["count"] / failing - 0.25) <= 4 / math.sqrt(failing)
    bad = plan.where((F.col("n_laps") < 10) | (F.col("n_laps") > 50)
                     | (F.col("failing") & ((F.col("failure_lap") < F.floor(F.col("n_laps") / 2))
                                            | (F.col("failure_lap") > F.col("n_laps"))))
                     | (~F.col("failing") & F.col("failure_lap").isNotNull()))
    assert bad.count() == 0


def test_baseline_means(spark):
    laps = td.baseline_laps(td.sample_failure_plan(_vehicles(spark, 2000))).cache()
    n = laps.count()
    for col, mean, sd in [("speed_mean", 120, 5), ("nmot_mean", 6000, 200), ("ath_max", 100, 2),
                          ("accx_can_min", -2, 0.3), ("Steering_Angle_std", 5, 1)]:
        got = laps.agg(F.avg(col)).collect()[0][0]
        assert abs(got - mean) <= 4 * sd / math.sqrt(n), col
    assert laps.where((F.col("samples_per_lap") < 90) | (F.col("samples_per_lap") > 109)).count() == 0
    assert laps.where((F.col("gear_mean") < 1) | (F.col("gear_mean") > 6)).count() == 0


def test_build_is_repeatable_and_partition_free(spark, sf001):
    vehicles = spark.read.parquet(f"{sf001}/labelled_laps.parquet").select("vehicle_id")
    a = spark_rows(td.build_training_set(vehicles.repartition(2)))
    b = spark_rows(td.build_training_set(vehicles.repartition(9)))
    assert_same_rows(a, b, tol=0.0)


def test_degradation_zero_progress_changes_nothing(spark, odd):
    laps = spark.read.parquet(f"{odd}/labelled_laps.parquet")
    shifted = td.inject_degradation(laps.withColumn("progress", F.lit(0.0)))
    assert_same_rows(spark_rows(shifted.select(*laps.columns)), spark_rows(laps), tol=0.0)


def test_planted_drift_trains_a_useful_model(spark):
    from pitlane.operators import ml

    vehicles = _vehicles(spark, 150)
    data = td.build_training_set(vehicles).cache()
    model = ml.train_classifier(data, "dnf_flag", ml.TrainingConfig(num_trees=50, max_depth=8))
    assert model.metrics["auc"] >= 0.7


def test_gearbox_only_plan(spark):
    plan = td.sample_gearbox_plan(_vehicles(spark, 2000), target_rows=2000 * 14 * 900).cache()
    assert plan.where(F.col("n_laps") != 14).count() == 0
    failing = plan.where("failing")
    assert failing.where(F.col("failure_component") != "gearbox").count() == 0
    assert failing.where((F.col("failure_lap") < 1) | (F.col("failure_lap") > 14)).count() == 0
    share = failing.count() / plan.count()
    assert abs(share - 0.3) <= 3 / math.sqrt(plan.count())


@pytest.mark.parametrize("component, signal, loss", [
    ("engine", "speed", 0.4), ("engine", "nmot", 0.5), ("gearbox", "speed", 0.3), ("brakes", "pbrake_f", 0.6),
    ("brakes", "pbrake_r", 0.6), ("tires", "speed", 0.2), ("gearbox", "nmot", 0.0)])
def test_failures_move_the_level_of_samples_and_not_their_noise(spark, component, signal, loss):
    """At a progress where no floor cuts into the noise."""
    progress = 0.3
    laps = spark.range(40).select(F.concat(F.lit("T-"), "id").alias("vehicle_id"), F.lit(3).alias("lap"))
    per_lap = lambda df: {r.vehicle_id: r for r in td.expand_laps_to_samples(df).where(F.col("telemetry_name") == signal)
                          .groupBy("vehicle_id").agg(F.avg("telemetry_value").alias("m"), F.stddev("telemetry_value").alias("sd")).collect()}
    healthy = per_lap(laps)
    failing = per_lap(laps.withColumns({"progress": F.lit(progress), "failure_component": F.lit(component)}))
    for v, r in failing.items():
        assert r.m == pytest.approx((1 - loss * progress) * healthy[v].m, abs=max(0.5, 0.2 * healthy[v].sd))
        assert r.sd == pytest.approx(healthy[v].sd, rel=1e-6)


def test_combined_laps_match_sql(spark, odd):
    got = training_jobs.combined_laps(spark, odd)
    assert_same_rows(spark_rows(got), duck_rows(duck(odd), training_jobs.COMBINED_LAPS_SQL))
    assert dict(got.dtypes)["samples_per_lap"] == "bigint"


@pytest.mark.parametrize("growth", [0.4, 1.0, 1.25])
def test_sized_training_set_has_the_exact_first_rows(spark, odd, growth):
    stored = spark.read.parquet(f"{odd}/labelled_laps.parquet")
    n = round(growth * stored.count())
    got = training_jobs.sized_training_set(spark, odd, growth).select("vehicle_id", "lap")
    assert got.count() == n
    kept = got.where("vehicle_id not like 'NEW-%'")
    assert_same_rows(spark_rows(kept), spark_rows(stored.select("vehicle_id", "lap").orderBy("vehicle_id", "lap").limit(n)))
    new = sorted(spark_rows(got.where("vehicle_id like 'NEW-%'")))
    every = sorted(spark_rows(training_jobs.td.build_training_set(
        stored.selectExpr("concat('NEW-', vehicle_id) as vehicle_id").distinct(), columns=stored.columns).select("vehicle_id", "lap")))
    assert new == every[:len(new)]


def test_few_laps_expand_to_samples_in_several_tasks(spark):
    laps = spark.range(40).selectExpr("'GR86-1' as vehicle_id", "cast(id as int) as lap").coalesce(1)
    samples = td.expand_laps_to_samples(laps)
    assert samples.count() == 40 * 900
    assert samples.select(F.spark_partition_id()).distinct().count() > 1
