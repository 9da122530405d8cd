"""Publishing: keep the keyed latest-score snapshot current.

The snapshot holds one row per vehicle (id, lap, DNF score, status, time).
Publishing merges new rows into the stored table and writes the result as a
new version under a folder that the caller names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import scores
from pitlane.plans import model_jobs
from pitlane.plans.common import read
from pitlane.session import scratch_path
from pitlane.sources import model_store, snapshot
from pitlane.sources.tables import write_table


def publish_snapshot(spark: SparkSession, initial: DataFrame, new_rows: DataFrame, root: str) -> DataFrame:
    """Merge new rows into the newest version under ``root``, publish the next one, and read it back.

    ``initial`` is the table to start from while nothing is published there.
    """
    stored = snapshot.read_latest(spark, root, initial)
    merged = snapshot.upsert(stored.select(*snapshot.SNAPSHOT_COLUMNS), new_rows.select(*snapshot.SNAPSHOT_COLUMNS))
    path = snapshot.publish(spark, merged, root)
    return spark.read.parquet(path)


def snapshot_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish each car's latest stored score into the keyed snapshot, at ``root`` or in a folder of this run."""
    new_rows = scores.snapshot_rows(scores.latest_scores(read(spark, data_dir, "scored_laps")))
    root = root or scratch_path(spark, "score-snapshot")
    return publish_snapshot(spark, read(spark, data_dir, "score_snapshot"), new_rows, root)


def score_and_publish(spark: SparkSession, data_dir: str, root: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Score stored laps with the saved DNF model, write the scored table, and
    publish each vehicle's latest score (at its highest lap) into the snapshot."""
    model = model_store.load_model(spark, model_path) if model_path else model_jobs.train_or_load(spark, data_dir)[0]
    laps = read(spark, data_dir, "labelled_laps")
    scored = model_jobs.score_laps(model, laps)
    out = scratch_path(spark, "scored-laps")
    write_table(scored, out)
    stored_scores = spark.read.parquet(out)
    latest = stored_scores.where(F.col("lap").isNotNull()).groupBy("vehicle_id").agg(
        F.max(F.struct("lap", "dnf_score", "STATUS")).alias("b"))
    new_rows = latest.select(
        "vehicle_id", F.col("b.lap").alias("lap"), F.col("b.dnf_score").alias("dnf_score"),
        F.col("b.STATUS").alias("status"), F.current_timestamp().alias("updated_at"))
    root = root or scratch_path(spark, "score-snapshot")
    return publish_snapshot(spark, read(spark, data_dir, "score_snapshot"), new_rows, root)


# Reference SQL (DuckDB dialect) for the deterministic publish job.
SNAPSHOT_UPSERT_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT trim(vehicle_id, ' ' || chr(9) || chr(10) || chr(13)) AS car, *,
           row_number() OVER (PARTITION BY trim(vehicle_id, ' ' || chr(9) || chr(10) || chr(13)), lap
                              ORDER BY scored_at DESC) AS rn
    FROM scored_laps) WHERE rn = 1),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY car ORDER BY lap DESC) AS rn2 FROM cur)
           WHERE rn2 = 1),
new AS (SELECT car AS vehicle_id, lap, dnf_score, STATUS AS status, scored_at AS updated_at FROM latest)
SELECT * FROM new
UNION ALL
SELECT vehicle_id, lap, dnf_score, status, updated_at FROM score_snapshot
WHERE vehicle_id NOT IN (SELECT vehicle_id FROM new)
"""
