"""Split, scaling, labels, metrics and model bundles."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pitlane.operators import backtest, ml, network, scores
from pitlane.plans import model_jobs, publish_jobs
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (model_jobs.standardize_features, model_jobs.STANDARDIZE_FEATURES_SQL),
    (model_jobs.component_labels, model_jobs.COMPONENT_LABELS_SQL),
    (model_jobs.feature_columns, model_jobs.FEATURE_COLUMNS_SQL),
    (publish_jobs.snapshot_upsert, publish_jobs.SNAPSHOT_UPSERT_SQL),
], ids=["standardize_features", "component_labels", "feature_columns", "snapshot_upsert"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql))


def test_split_quota_and_partition_independence(spark, odd):
    laps = spark.read.parquet(f"{odd}/labelled_laps.parquet")
    a = ml.stratified_split(laps.repartition(3), "dnf_flag").cache()
    b = ml.stratified_split(laps.repartition(7), "dnf_flag")
    assert a.count() == laps.count()
    counts = {(r["dnf_flag"], r["split"]): r["count"] for r in a.groupBy("dnf_flag", "split").count().collect()}
    for cls in (0, 1):
        n = counts.get((cls, "test"), 0) + counts.get((cls, "train"), 0)
        assert abs(counts.get((cls, "test"), 0) - round(0.2 * n)) <= 1
    def key(df):
        return sorted(map(tuple, df.select("vehicle_id", "lap", "split").collect()))

    assert key(a) == key(b)


def test_split_of_repeated_rows_counts_each_copy(spark):
    # Made-up rows: one row repeated ten times and five distinct rows.
    rows = [("A", 1, 0)] * 10 + [("B", i, 0) for i in range(5)]
    df = spark.createDataFrame(rows, "vehicle_id string, lap int, dnf_flag int")
    split = ml.stratified_split(df, "dnf_flag")
    assert split.count() == 15
    assert split.where("split = 'test'").count() == 3


def test_split_broadcasts_its_counts_and_never_the_rows(spark):
    # Made-up rows.
    df = spark.createDataFrame([("A", i, i % 2) for i in range(10)], "vehicle_id string, lap int, dnf_flag int")
    plan = ml.stratified_split(df, "dnf_flag")._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0]


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.6), (0, 0.1)], "label int, probability double")
    m = scores.classification_metrics(df, "label", "probability").collect()[0]
    assert (m.precision, m.recall, m.f1, m.accuracy) == pytest.approx((0.5, 0.5, 0.5, 0.6))
    a = scores.exact_auc(df, "label", "probability").collect()[0]
    assert a.auc == pytest.approx(0.75)
    assert (a.positives, a.negatives) == (2, 3)


def test_auc_with_few_buckets_equals_pairs(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = scores.exact_auc(df, "label", "score", buckets=4).collect()[0].auc
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want)


def test_forest_bundle_round_trip(spark, sf001):
    rows = model_jobs.model_store_roundtrip(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/labelled_laps.parquet").count()
    assert all(r.score_before == r.score_after for r in rows)


def test_missing_model_is_an_error(spark, tmp_path):
    from pitlane.sources import model_store

    with pytest.raises(model_store.ModelNotFoundError):
        model_store.load_model(spark, str(tmp_path / "nothing-here"))


def test_scores_and_timeline_laws(spark, sf001):
    scored = model_jobs.score_dnf(spark, sf001)
    n = spark.read.parquet(f"{sf001}/labelled_laps.parquet").count()
    assert scored.count() == n
    assert scored.where((F.col("dnf_score") < 0) | (F.col("dnf_score") > 100)).count() == 0
    assert scored.where(F.round(F.col("dnf_score"), 2) != F.col("dnf_score")).count() == 0
    tl = model_jobs.prediction_timeline(spark, sf001)
    bad = tl.where(~(((F.col("dnf_probability") > 70) & (F.col("risk_level") == "high"))
                     | ((F.col("dnf_probability") > 40) & (F.col("dnf_probability") <= 70) & (F.col("risk_level") == "medium"))
                     | ((F.col("dnf_probability") <= 40) & (F.col("risk_level") == "low"))))
    assert bad.count() == 0
    imp = model_jobs.top_feature_importances(spark, sf001).collect()
    assert [r.rank for r in imp] == list(range(1, 11))
    assert sum(r.importance for r in imp) <= 1.0 + 1e-9


def test_forest_quality_on_planted_faults(spark):
    import os

    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    m = model_jobs.train_dnf_forest(spark, sf01).collect()[0]
    assert m.auc >= 0.7
    assert m.train_rows + m.test_rows == spark.read.parquet(f"{sf01}/labelled_laps.parquet").count()
    comps = model_jobs.train_component_models(spark, sf01).collect()
    assert all(r.auc >= 0.7 for r in comps if r.trained)


def test_score_and_publish_laws(spark, sf001):
    published = publish_jobs.score_and_publish(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/score_snapshot.parquet")
    laps = spark.read.parquet(f"{sf001}/labelled_laps.parquet")
    assert published.count() == published.select("vehicle_id").distinct().count()
    assert published.where((F.col("dnf_score") < 0) | (F.col("dnf_score") > 100)).count() == 0
    new_ids = {r[0] for r in laps.select("vehicle_id").distinct().collect()}
    untouched = stored.where(~F.col("vehicle_id").isin(list(new_ids)))
    kept = published.join(untouched.select("vehicle_id"), "vehicle_id")
    assert_same_rows(spark_rows(kept.select(*stored.columns)), spark_rows(untouched))
    scores = model_jobs.score_dnf(spark, sf001)
    top = laps.groupBy("vehicle_id").agg(F.max("lap").alias("lap")).join(scores, ["vehicle_id", "lap"]).dropDuplicates()
    want = spark_rows(top.select("vehicle_id", "lap", "dnf_score"))
    assert_same_rows(spark_rows(published.where(F.col("vehicle_id").isin(list(new_ids)))
                                .select("vehicle_id", "lap", "dnf_score")), want)


def test_training_with_one_class_still_scores(spark, sf001):
    laps = spark.read.parquet(f"{sf001}/labelled_laps.parquet").withColumn("dnf_flag", F.lit(0))
    model = ml.train_classifier(laps, "dnf_flag", ml.TrainingConfig(num_trees=5, max_depth=3))
    assert model.metrics["auc"] is None
    scored = ml.score_probability(model, laps, "p")
    assert scored.where(F.col("p").isNull() | (F.col("p") < 0) | (F.col("p") > 100)).count() == 0


def test_network_quality_and_component_scores(spark, sf001):
    assert model_jobs.train_dnf_mlp(spark, sf001).collect()[0].auc >= 0.6
    rows = model_jobs.score_components(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/labelled_laps.parquet").count()
    for r in rows:
        found = {c.removesuffix("_failure_prob"): r[c] for c in model_jobs.PROB_COLUMNS}
        assert all(0 <= p <= 100 for p in found.values())
        assert r.max_component_prob == max(found.values()) == found[r.predicted_component]


def test_folds_hold_whole_vehicles_in_equal_numbers(spark):
    for n in (0, 1, 4, 5, 103):
        laps = spark.createDataFrame([(f"V{i}", lap) for i in range(n) for lap in (1, 2)], "vehicle_id string, lap int")
        folds = {r.vehicle_id: r.fold for r in backtest.vehicle_folds(laps, buckets=8).collect()}
        sizes = [list(folds.values()).count(k) for k in range(5)]
        assert len(folds) == n and max(sizes) - min(sizes) <= 1
        again = backtest.vehicle_folds(laps.union(laps).repartition(3), buckets=8).collect()
        assert folds == {r.vehicle_id: r.fold for r in again}


def test_warnings_per_vehicle(spark):
    # Made-up laps: A fails on lap 5 and is warned of on lap 3, B fails unwarned, C is fine but warned of.
    rows = [("A", 0, lap, int(lap >= 4), "engine" if lap >= 4 else "none", 5, 0.2 * lap) for lap in (1, 2, 3, 4, 4)]
    rows += [("B", 1, 1, 1, "tires", 2, 0.5), ("C", 2, 7, 0, "none", None, 0.9)]
    scored = spark.createDataFrame(rows, "vehicle_id string, fold int, lap int, dnf_flag int, failed_component string, "
                                         "failure_lap int, probability double")
    assert sorted(map(tuple, backtest.failure_warnings(scored).collect())) == [
        ("A", 0, 4, "engine", 4, 5, 3, 2), ("B", 1, 1, "tires", 1, 2, None, None), ("C", 2, 1, "none", None, None, 7, None)]


def test_backtest_warns_of_most_failures_in_unseen_vehicles(spark):
    import os

    laps = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labelled_laps.parquet"))
    warnings, metrics = model_jobs.backtest_warnings(spark, laps)
    rows = warnings.collect()
    failing = [r.warned_from is not None for r in rows if r.failing_from is not None]
    others = [r.warned_from is not None for r in rows if r.failing_from is None]
    assert len(rows) == laps.select("vehicle_id").distinct().count() and metrics["rows"] == laps.count()
    assert sum(failing) >= 0.8 * len(failing) and sum(others) <= 0.25 * len(others) and metrics["auc"] >= 0.7


def test_network_gradient_matches_differences_and_predictions_match_the_model(spark):
    layers, rng = [3, 4, 2], np.random.default_rng(5)
    x, weights = rng.normal(size=(20, 3)), rng.normal(size=26)
    y = (x.sum(axis=1) > 0).astype(int)
    _, gradient = network.loss_and_gradient(weights, layers, x, y)
    for i in range(26):
        step = np.eye(26)[i] * 1e-5
        rise = network.loss_and_gradient(weights + step, layers, x, y)[0] - network.loss_and_gradient(weights - step, layers, x, y)[0]
        assert gradient[i] == pytest.approx(rise / 2e-5, abs=1e-6)
    rows = spark.createDataFrame([(Vectors.dense(v), float(c)) for v, c in zip(x, y)], ["__features", "y"])
    fitted = network.NetworkClassifier(layers, "y", max_iter=300, seed=1).fit(rows)
    loss, _ = network.loss_and_gradient(fitted.weights.toArray(), layers, x, y)
    given = [r.probability[int(r.y)] for r in fitted.transform(rows).collect()]
    assert loss == pytest.approx(-np.log(given).sum(), abs=1e-6) and loss < 0.1 * 20 * np.log(2)


def test_network_does_not_depend_on_where_rows_lie(spark):
    # As many rows again must not change what is fitted: the loss is a mean over all rows, wherever they lie.
    rows = spark.range(400).select(array_to_vector(F.array((F.col("id") % 7).cast("double"), F.col("id") % 3 - 1.0)).alias("__features"),
                                   (F.col("id") % 7 > 3).cast("double").alias("y"))
    once, twice = (network.NetworkClassifier([2, 3, 2], "y", max_iter=5, seed=1).fit(r).weights.toArray()
                   for r in (rows.coalesce(1), rows.union(rows).repartition(5)))
    assert once == pytest.approx(twice, abs=1e-3)
