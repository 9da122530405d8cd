"""Streaming jobs: laps and scores read as a stream, run until the input is
consumed (``availableNow``), with checkpoints and sinks under a fresh folder
of the session's working folder. Each job returns its sink's final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import wear
from pitlane.plans import model_jobs
from pitlane.plans.common import read, table_path
from pitlane.session import scratch_path
from pitlane.sources import snapshot
from pitlane.sources.tables import write_table
from pitlane.specs import WearSettings, scoring_features
from pitlane.streaming import laps_stream

# Files that one batch of predictions or snapshot rows takes. Their results do
# not depend on how the input is cut; wear scores need laps in order, so their
# streams take all that is there.
FILES_PER_BATCH = 200

# Laps of each vehicle that are scored in batch before a stream goes on.
STORED_LAPS = 20

SCORE_COLUMNS = ["vehicle_id", "lap", "component", "instant_score", "wear_score"]


def _laps_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    path = table_path(data_dir, "labelled_laps")
    return laps_stream.stream_files(spark, path, spark.read.parquet(path).schema, files_per_batch=files_per_batch)


def run_wear_scores(spark: SparkSession, data_dir: str, run_dir: str, settings: WearSettings = WearSettings(),
                    scored: DataFrame | None = None) -> str:
    """Stream laps through frozen-bound wear scoring into ``run_dir/scores``, from the stored scores ``scored`` on."""
    bounds = wear.fleet_bounds(read(spark, data_dir, "labelled_laps"), scoring_features(settings.components))
    out = laps_stream.wear_score_stream(_laps_stream(spark, data_dir), bounds, settings, scored)
    laps_stream.run_to_end(laps_stream.write_stream(out, f"{run_dir}/scores", f"{run_dir}/checkpoint"))
    return f"{run_dir}/scores"


def stream_wear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wear scored lap by lap from a stream, with frozen fleet bounds."""
    sink = run_wear_scores(spark, data_dir, scratch_path(spark, "stream-wear"))
    return spark.read.parquet(sink).where(F.col("kind") == "score").select(*SCORE_COLUMNS)


def continue_wear_scores(spark: SparkSession, data_dir: str, stored_laps: int = STORED_LAPS) -> DataFrame:
    """Wear scores of which a batch job stored the first laps and a stream adds the later ones.

    The stream starts from where the stored scores stand, so it scores no stored lap again.
    """
    run_dir = scratch_path(spark, "continue-wear")
    laps = read(spark, data_dir, "labelled_laps")
    bounds = wear.fleet_bounds(laps, scoring_features(WearSettings().components))
    first = laps.where(F.col("lap") <= stored_laps).dropDuplicates(["vehicle_id", "lap"])
    write_table(wear.wear_scores(first, bounds=bounds), f"{run_dir}/stored")
    scored = spark.read.parquet(f"{run_dir}/stored")
    added = spark.read.parquet(run_wear_scores(spark, data_dir, run_dir, scored=scored))
    return scored.select(*SCORE_COLUMNS).union(added.where(F.col("kind") == "score").select(*SCORE_COLUMNS))


def run_wear_replay(spark: SparkSession, data_dir: str, run_dir: str, settings: WearSettings = WearSettings()) -> str:
    out = laps_stream.wear_replay_stream(_laps_stream(spark, data_dir), settings)
    laps_stream.run_to_end(laps_stream.write_stream(out, f"{run_dir}/scores", f"{run_dir}/checkpoint"))
    return f"{run_dir}/scores"


def stream_wear_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live-viewer scores of each arriving lap, with bounds over the laps so far."""
    sink = run_wear_replay(spark, data_dir, scratch_path(spark, "stream-replay"))
    return spark.read.parquet(sink).where(F.col("kind") == "score").select(*SCORE_COLUMNS)


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """DNF and component predictions of each arriving lap (models loaded once)."""
    run_dir = scratch_path(spark, "stream-predictions")
    timeline = model_jobs.timeline(spark, data_dir, _laps_stream(spark, data_dir, FILES_PER_BATCH))
    laps_stream.run_to_end(laps_stream.write_stream(timeline, f"{run_dir}/timeline", f"{run_dir}/checkpoint"))
    return spark.read.parquet(f"{run_dir}/timeline")


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the keyed latest-score table current from a stream of scored laps."""
    run_dir = scratch_path(spark, "stream-snapshot")
    path = table_path(data_dir, "scored_laps")
    scored = laps_stream.stream_files(spark, path, spark.read.parquet(path).schema, files_per_batch=FILES_PER_BATCH)
    root = f"{run_dir}/snapshot"

    def initial() -> DataFrame:
        return read(spark, data_dir, "score_snapshot").select(*snapshot.SNAPSHOT_COLUMNS)

    laps_stream.run_to_end(laps_stream.run_snapshot_stream(spark, scored, root, f"{run_dir}/checkpoint", initial))
    latest = snapshot.read_latest(spark, root, initial=None)
    return latest if latest is not None else initial()


# Reference SQL (DuckDB dialect): the final snapshot after every scored lap
# has been offered; a candidate wins with a higher lap, or an equal lap and a
# later time, and the stored row keeps full ties.
STREAM_SNAPSHOT_SQL = """
WITH both_rows AS (
  SELECT vehicle_id, lap, dnf_score, status, updated_at, 1 AS src FROM score_snapshot
  UNION ALL
  SELECT trim(vehicle_id, ' ' || chr(9) || chr(10) || chr(13)), lap, dnf_score, STATUS, scored_at, 0 FROM scored_laps)
SELECT vehicle_id, lap, dnf_score, status, updated_at FROM both_rows
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY lap DESC, updated_at DESC, src DESC) = 1
"""
