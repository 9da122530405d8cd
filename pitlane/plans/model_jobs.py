"""Model jobs over the labelled per-lap table (``labelled_laps``).

Training saves a bundle under the session's working folder (its checkpoint
directory), keyed by the input files and the settings, so later scoring jobs
on the same table load that bundle instead of fitting again.
"""

from __future__ import annotations

import hashlib
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.columns import riskiest_component, risk_band
from pitlane.operators import backtest, ml
from pitlane.plans.common import read, table_path
from pitlane.session import exists, hadoop_path, scratch_path, work_dir
from pitlane.sources import model_store
from pitlane.specs import COMPONENT_NAMES, MODEL_FEATURES, TrainingConfig

DNF_FOREST = TrainingConfig()
DNF_MLP = TrainingConfig(model_type="mlp", scale=True)
COMPONENT_FOREST = TrainingConfig(num_trees=200, max_depth=10, scale=True)
TIMELINE_MAX_LAP = 20

METRIC_SCHEMA = ("auc double, precision double, recall double, f1 double, accuracy double, "
                 "train_rows bigint, test_rows bigint")
COMPONENT_SCHEMA = ("component string, trained boolean, precision double, recall double, f1 double, "
                    "accuracy double, auc double, support bigint")
PROB_COLUMNS = [f"{c}_failure_prob" for c in COMPONENT_NAMES]


def _fingerprint(spark: SparkSession, path: str, settings: dict) -> str:
    files = sorted(spark.read.parquet(path).inputFiles())
    parts = [json.dumps(settings, sort_keys=True)]
    for f in files:
        found, fs = hadoop_path(spark, f)
        status = fs.getFileStatus(found)
        parts.append(f"{f}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


def model_dir(spark: SparkSession, data_dir: str, kind: str, settings: dict) -> str:
    fp = _fingerprint(spark, table_path(data_dir, "labelled_laps"), {"kind": kind, **settings})
    return f"{work_dir(spark)}/models/{kind}-{fp}"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labelled_laps")


def train_or_load(spark: SparkSession, data_dir: str, config: TrainingConfig = DNF_FOREST,
                  label: str = "dnf_flag") -> tuple[ml.TrainedModel, str]:
    """The DNF model of this table and settings: loaded if saved, else fitted and saved."""
    path = model_dir(spark, data_dir, f"dnf-{config.model_type}", {"label": label, **asdict(config)})
    if exists(spark, f"{path}/manifest/_SUCCESS"):
        return model_store.load_model(spark, path), path
    return train_and_save(spark, _labelled(spark, data_dir), path, config, label), path


def model_features(laps: DataFrame) -> list[str]:
    """The 25 model features that the table has, or its numeric columns if it has none of them.

    Tables from race ingest also hold results such as the final position, which would give the label away.
    """
    return [f for f in MODEL_FEATURES if f in laps.columns] or ml.feature_columns(laps)


def train_and_save(spark: SparkSession, laps: DataFrame, path: str, config: TrainingConfig = DNF_FOREST,
                   label: str = "dnf_flag") -> ml.TrainedModel:
    """Fit the DNF classifier on a labelled per-lap table and save it at ``path``."""
    model = ml.train_classifier(laps, label, config, features=model_features(laps))
    model_store.save_model(spark, model, path)
    return model


def score_laps(model: ml.TrainedModel, laps: DataFrame) -> DataFrame:
    """Append ``dnf_score``, 100 x P(DNF) rounded to two places; the table needs no labels."""
    kept = ml.spread(laps.drop("dnf_score"))
    return ml.score_probability(model, kept, "__p").withColumn("dnf_score", ml.round_percent(F.col("__p"))).drop("__p")


def train_components_or_load(spark: SparkSession, data_dir: str, config: TrainingConfig = COMPONENT_FOREST):
    """Per-component models of this table: loaded if saved, else fitted and saved.

    Each component gets its own split on its own label, its own scaler and
    forest; a component without positive rows is not trained.
    """
    path = model_dir(spark, data_dir, "components", asdict(config))
    if exists(spark, f"{path}/manifest/_SUCCESS"):
        return model_store.load_component_models(spark, path), model_store.read_manifest(
            spark, f"{path}/manifest"), path
    models = train_components(spark, _labelled(spark, data_dir), path, config)
    return models, model_store.read_manifest(spark, f"{path}/manifest"), path


def train_components(spark: SparkSession, table: DataFrame, path: str,
                     config: TrainingConfig = COMPONENT_FOREST) -> dict[str, ml.TrainedModel | None]:
    """Fit one classifier per component on a labelled per-lap table and save them at ``path``."""
    features = model_features(table)
    laps = ml.component_labels(table).cache()
    positives = laps.agg(*[F.sum(f"{c}_label").alias(c) for c in COMPONENT_NAMES]).collect()[0].asDict()

    def fit(comp: str):
        others = [f"{c}_label" for c in COMPONENT_NAMES if c != comp]
        return ml.train_classifier(laps.drop(*others), f"{comp}_label", config, features=features)

    # The component fits are independent jobs; submitting them together lets
    # the scheduler run their tasks side by side.
    trainable = [c for c in COMPONENT_NAMES if positives[c]]
    with ThreadPoolExecutor(max_workers=max(1, len(trainable))) as pool:
        fitted = dict(zip(trainable, pool.map(fit, trainable)))
    models = {c: fitted.get(c) for c in COMPONENT_NAMES}
    metrics = {c: (fitted[c].metrics if c in fitted else None) for c in COMPONENT_NAMES}
    laps.unpersist()
    model_store.save_component_models(spark, models, metrics, features, path)
    return models


def _metrics_frame(spark: SparkSession, metrics: dict) -> DataFrame:
    keys = ["auc", "precision", "recall", "f1", "accuracy", "train_rows", "test_rows"]
    return spark.createDataFrame([tuple(metrics.get(k) for k in keys)], METRIC_SCHEMA)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature columns of the per-lap table, by schema rule."""
    names = ml.feature_columns(_labelled(spark, data_dir))
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature string")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded train/test split (test share 0.2, seed 42) keeping DNF class shares."""
    split = ml.stratified_split(_labelled(spark, data_dir), "dnf_flag", test_size=0.2, seed=42)
    return split.select("vehicle_id", "lap", "dnf_flag", "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation (1 when zero or undefined) of the 25 model features."""
    laps = _labelled(spark, data_dir)
    aggs = []
    for f in MODEL_FEATURES:
        v = F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double"))
        aggs += [F.avg(v).alias(f"{f}__mean"), F.stddev_pop(v).alias(f"{f}__sd")]
    wide = laps.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.coalesce(F.col(f"{f}__mean"), F.lit(0.0)).alias("mean"),
                 F.when(F.col(f"{f}__sd").isNull() | (F.col(f"{f}__sd") == 0), F.lit(1.0))
                 .otherwise(F.col(f"{f}__sd")).alias("scale"))
        for f in MODEL_FEATURES])
    return wide.select(F.inline(rows))


def component_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest 0/1 failure labels per component for each lap."""
    labelled = ml.component_labels(_labelled(spark, data_dir))
    return labelled.select("vehicle_id", "lap", *[f"{c}_label" for c in COMPONENT_NAMES])


def train_dnf_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the default DNF classifier (400-tree forest)."""
    model, _ = train_or_load(spark, data_dir, DNF_FOREST)
    return _metrics_frame(spark, model.metrics)


def train_dnf_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the alternative DNF classifier (128-64 network)."""
    model, _ = train_or_load(spark, data_dir, DNF_MLP)
    return _metrics_frame(spark, model.metrics)


def train_component_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one classifier per component and report its test metrics."""
    _, manifest, _ = train_components_or_load(spark, data_dir)
    rows = []
    for comp in COMPONENT_NAMES:
        m = manifest["metrics"].get(comp)
        if m is None:
            rows.append((comp, False, None, None, None, None, None, None))
        else:
            rows.append((comp, True, m["precision"], m["recall"], m["f1"], m["accuracy"], m["auc"], m["support"]))
    return spark.createDataFrame(rows, COMPONENT_SCHEMA)


def _with_component_probs(spark: SparkSession, data_dir: str, laps: DataFrame) -> DataFrame:
    models, _, _ = train_components_or_load(spark, data_dir)
    out = laps
    for comp in COMPONENT_NAMES:
        model = models.get(comp)
        col = f"{comp}_failure_prob"
        out = ml.score_probability(model, out, col) if model is not None else out.withColumn(col, F.lit(0.0))
    return out


def score_dnf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap with its DNF score: 100 x P(DNF) rounded to two places."""
    model, _ = train_or_load(spark, data_dir, DNF_FOREST)
    return score_laps(model, _labelled(spark, data_dir)).select("vehicle_id", "lap", "dnf_score")


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap with four component failure probabilities and the riskiest component."""
    scored = _with_component_probs(spark, data_dir, ml.spread(_labelled(spark, data_dir)))
    best = riskiest_component(PROB_COLUMNS, COMPONENT_NAMES)
    return scored.select("vehicle_id", "lap", *PROB_COLUMNS, best["name"].alias("predicted_component"),
                         best["value"].alias("max_component_prob"))


def timeline(spark: SparkSession, data_dir: str, laps: DataFrame) -> DataFrame:
    """DNF probability, risk level and component probabilities of each lap row."""
    model, _ = train_or_load(spark, data_dir, DNF_FOREST)
    scored = ml.score_probability(model, ml.spread(laps), "dnf_probability")
    scored = _with_component_probs(spark, data_dir, scored)
    return scored.select("vehicle_id", "lap", "dnf_probability", risk_band("dnf_probability").alias("risk_level"),
                         *PROB_COLUMNS)


def prediction_timeline(spark: SparkSession, data_dir: str, max_lap: int = TIMELINE_MAX_LAP) -> DataFrame:
    """Per-lap predictions of every vehicle up to a lap cut-off."""
    return timeline(spark, data_dir, _labelled(spark, data_dir).where(F.col("lap") <= F.lit(max_lap)))


def backtest_warnings(spark: SparkSession, laps: DataFrame,
                      config: TrainingConfig = DNF_FOREST) -> tuple[DataFrame, dict]:
    """Failure warnings per vehicle from models that never saw it, and the metrics over all laps so scored."""
    dealt = backtest.with_folds(laps, seed=config.seed).cache()
    scored = backtest.score_unseen_vehicles(dealt, "dnf_flag", config, model_features(laps))
    path = scratch_path(spark, "backtest")
    scored.select("vehicle_id", "fold", "lap", "dnf_flag", "failed_component", "failure_lap", "probability"
                  ).write.parquet(path)
    dealt.unpersist()
    scored = spark.read.parquet(path)
    metrics = ml.probability_metrics(scored.select(F.col("dnf_flag").alias("label"), "probability"))
    return backtest.failure_warnings(scored), metrics


def backtest_failure_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early the DNF forest warns of failures in cars it never saw; its metrics go to the log."""
    warnings, metrics = backtest_warnings(spark, _labelled(spark, data_dir))
    logging.getLogger(__name__).info("backtest over unseen vehicles: %s", json.dumps(metrics))
    return warnings


def top_feature_importances(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most important features of the DNF forest."""
    model, _ = train_or_load(spark, data_dir, DNF_FOREST)
    pairs = sorted(ml.feature_importances(model), key=lambda p: (-p[1], p[0]))[:n]
    return spark.createDataFrame([(i, f, v) for i, (f, v) in enumerate(pairs, start=1)],
                                 "rank int, feature string, importance double")


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every lap with the trained forest before and after a save and a
    reload in a separate session; the two scores must agree."""
    model, path = train_or_load(spark, data_dir, DNF_FOREST)
    laps = ml.spread(_labelled(spark, data_dir))
    before = ml.score_probability(model, laps, "score_before")
    other = spark.newSession()
    reloaded = model_store.load_model(other, path, reuse=False)
    after = ml.score_probability(reloaded, before, "score_after")
    return after.select("vehicle_id", "lap", "score_before", "score_after")


# Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.
STANDARDIZE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, coalesce(avg(CASE WHEN NOT isnan({f}) THEN {f} END), 0.0) AS mean, "
    f"CASE WHEN coalesce(stddev_pop(CASE WHEN NOT isnan({f}) THEN {f} END), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop(CASE WHEN NOT isnan({f}) THEN {f} END) END AS scale FROM labelled_laps"
    for f in MODEL_FEATURES)
COMPONENT_LABELS_SQL = "SELECT vehicle_id, lap, " + ", ".join(
    f"CASE WHEN failed_component = '{c}' THEN 1 ELSE 0 END AS {c}_label" for c in COMPONENT_NAMES
) + " FROM labelled_laps"
FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position, column_name AS feature
FROM (SELECT column_name, row_number() OVER () AS column_index, column_type
      FROM (DESCRIBE SELECT * FROM labelled_laps))
WHERE column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'BOOLEAN')
  AND column_name NOT IN ('dnf_flag', 'lap', 'vehicle_id', 'STATUS', 'failed_component', 'failure_component',
                          'failure_lap')
"""
