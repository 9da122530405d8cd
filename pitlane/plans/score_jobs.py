"""Views of stored model scores (``scored_laps``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import scores, wear
from pitlane.plans.common import read
from pitlane.specs import ALERT_PERCENT


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, medium or high DNF risk of each current lap score."""
    current = scores.current_scores(read(spark, data_dir, "scored_laps"))
    return scores.with_risk_band(current.select("vehicle_id", "lap", "dnf_score"))


def riskiest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component with the highest failure probability on each current lap score."""
    current = scores.current_scores(read(spark, data_dir, "scored_laps"))
    ranked = scores.with_riskiest_component(current)
    return ranked.select("vehicle_id", "lap", "predicted_component", "max_component_prob")


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's current score row at its highest lap."""
    latest = scores.latest_scores(read(spark, data_dir, "scored_laps"))
    return latest.select("vehicle_id", "lap", "dnf_score", *scores.PROB_COLUMNS, "STATUS", "scored_at")


def component_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars whose riskiest component on the latest lap is above ten percent."""
    return scores.component_alerts(scores.latest_scores(read(spark, data_dir, "scored_laps")))


def latest_score_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, the publishable latest score: id, lap, DNF score, status, time."""
    return scores.snapshot_rows(scores.latest_scores(read(spark, data_dir, "scored_laps")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of stored DNF scores."""
    rows = scores.current_dnf_rows(read(spark, data_dir, "scored_laps"))
    return scores.classification_metrics(rows, "label", "probability")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of stored DNF scores against the true labels."""
    rows = scores.current_dnf_rows(read(spark, data_dir, "scored_laps"))
    return scores.exact_auc(rows, "label", "score")


def fleet_risk_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per car: latest DNF risk, riskiest component, alert and most worn component."""
    latest = scores.latest_scores(read(spark, data_dir, "scored_laps"))
    board = scores.with_riskiest_component(scores.with_risk_band(latest))
    worn = wear.most_worn_component(wear.latest_wear(
        wear.wear_scores(read(spark, data_dir, "labelled_laps"), ordered_output=True)))
    worn = worn.select("vehicle_id", F.col("component").alias("worn_component"), F.col("wear_score").alias("worn_score"))
    return board.join(worn, "vehicle_id", "left").select(
        "vehicle_id", "lap", "dnf_score", "risk_level", "predicted_component", "max_component_prob",
        (F.col("max_component_prob") > F.lit(ALERT_PERCENT)).alias("alert"),
        "worn_component", "worn_score",
    )


# Reference SQL (DuckDB dialect) stating what each view returns.
CURRENT_SCORES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(vehicle_id, ' ' || chr(9) || chr(10) || chr(13)) AS car, *,
           row_number() OVER (PARTITION BY trim(vehicle_id, ' ' || chr(9) || chr(10) || chr(13)), lap
                              ORDER BY scored_at DESC) AS rn
    FROM scored_laps) WHERE rn = 1),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY car ORDER BY lap DESC) AS rn FROM cur) WHERE rn = 1),
ranked AS (
  SELECT *, CASE
      WHEN engine_failure_prob >= gearbox_failure_prob AND engine_failure_prob >= brakes_failure_prob
           AND engine_failure_prob >= tires_failure_prob THEN 'engine'
      WHEN gearbox_failure_prob >= brakes_failure_prob AND gearbox_failure_prob >= tires_failure_prob THEN 'gearbox'
      WHEN brakes_failure_prob >= tires_failure_prob THEN 'brakes' ELSE 'tires' END AS predicted_component,
    greatest(engine_failure_prob, gearbox_failure_prob, brakes_failure_prob, tires_failure_prob) AS max_component_prob
  FROM {source})
"""


def _with_current(body: str, source: str = "cur") -> str:
    return CURRENT_SCORES_SQL.format(source=source) + body


RISK_BAND_SQL = _with_current("""
SELECT car AS vehicle_id, lap, dnf_score,
       CASE WHEN dnf_score IS NULL THEN NULL WHEN dnf_score > 70 THEN 'high'
            WHEN dnf_score > 40 THEN 'medium' ELSE 'low' END AS risk_level
FROM cur
""")
RISKIEST_COMPONENT_SQL = _with_current(
    "SELECT car AS vehicle_id, lap, predicted_component, max_component_prob FROM ranked")
LATEST_PREDICTION_SQL = _with_current("""
SELECT car AS vehicle_id, lap, dnf_score, engine_failure_prob, gearbox_failure_prob, brakes_failure_prob,
       tires_failure_prob, STATUS, scored_at FROM latest
""")
COMPONENT_ALERTS_SQL = _with_current("""
SELECT car AS vehicle_id, lap, predicted_component AS component, max_component_prob AS probability
FROM ranked WHERE max_component_prob > 10
""", source="latest")
LATEST_SCORE_SNAPSHOT_SQL = _with_current("""
SELECT car AS vehicle_id, lap, dnf_score, STATUS AS status, scored_at AS updated_at FROM latest
""")
CLASSIFICATION_METRICS_SQL = _with_current("""
, c AS (
  SELECT sum(CASE WHEN dnf_score / 100 > 0.5 AND dnf_flag = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN dnf_score / 100 > 0.5 AND dnf_flag <> 1 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN NOT dnf_score / 100 > 0.5 AND dnf_flag = 1 THEN 1 ELSE 0 END) AS fn,
         sum(CASE WHEN (dnf_score / 100 > 0.5) = (dnf_flag = 1) THEN 1 ELSE 0 END) AS correct,
         sum(CASE WHEN dnf_flag = 1 THEN 1 ELSE 0 END) AS support, count(*) AS rows
  FROM cur WHERE dnf_score IS NOT NULL),
m AS (
  SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
         correct, support, rows FROM c)
SELECT precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN rows = 0 THEN 0.0 ELSE correct::DOUBLE / rows END AS accuracy,
       CAST(support AS BIGINT) AS support, CAST(rows AS BIGINT) AS rows
FROM m
""")
ROC_AUC_SQL = _with_current("""
, u AS (SELECT dnf_flag AS label, dnf_score AS score FROM cur WHERE dnf_score IS NOT NULL),
pairs AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS credit
  FROM u p JOIN u n ON p.label = 1 AND n.label = 0)
SELECT CASE WHEN (SELECT count(*) FROM u WHERE label = 1) > 0 AND (SELECT count(*) FROM u WHERE label = 0) > 0
            THEN credit / ((SELECT count(*) FROM u WHERE label = 1) * (SELECT count(*) FROM u WHERE label = 0)) END AS auc,
       (SELECT count(*) FROM u WHERE label = 1) AS positives,
       (SELECT count(*) FROM u WHERE label = 0) AS negatives
FROM pairs
""")
