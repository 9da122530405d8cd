"""Streams give the batch results, across micro-batches and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitlane.operators import wear
from pitlane.plans import stream_jobs
from pitlane.streaming import laps_stream
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

COLS = ["vehicle_id", "lap", "component", "instant_score", "wear_score"]


def _split_files(spark, src, parts):
    """The table written as several files, so the stream sees several batches."""
    out = tempfile.mkdtemp(prefix="laps-files-")
    df = spark.read.parquet(src)
    for i in range(parts):
        df.where(F.abs(F.hash("vehicle_id", "lap")) % parts == i).coalesce(1).write.parquet(f"{out}/part{i}")
    files = []
    for i in range(parts):
        for name in sorted(os.listdir(f"{out}/part{i}")):
            if name.endswith(".parquet"):
                files.append(f"{out}/part{i}/{name}")
    flat = tempfile.mkdtemp(prefix="laps-stream-")
    for i, f in enumerate(files):
        os.link(f, f"{flat}/{i:03d}.parquet")
    return flat


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_wear_scores_equal_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(stream_jobs.stream_wear_scores(spark, data_dir))
    laps = spark.read.parquet(f"{data_dir}/labelled_laps.parquet")
    want = spark_rows(wear.wear_scores(laps.dropDuplicates(["vehicle_id", "lap"])))
    assert_same_rows(got, want)


@pytest.mark.parametrize("stored_laps", [0, 12, 1000])
def test_stream_goes_on_from_stored_scores(spark, odd, stored_laps):
    """Stored and streamed scores together equal those of one batch, wherever the stream takes over."""
    got = spark_rows(stream_jobs.continue_wear_scores(spark, odd, stored_laps))
    laps = spark.read.parquet(f"{odd}/labelled_laps.parquet")
    assert_same_rows(got, spark_rows(wear.wear_scores(laps.dropDuplicates(["vehicle_id", "lap"]))))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_wear_replay_equals_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(stream_jobs.stream_wear_replay(spark, data_dir))
    laps = spark.read.parquet(f"{data_dir}/labelled_laps.parquet")
    want = spark_rows(wear.wear_replay_history(laps.dropDuplicates(["vehicle_id", "lap"])))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_snapshot_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(stream_jobs.stream_snapshot(spark, data_dir))
    assert_same_rows(got, duck_rows(duck(data_dir), stream_jobs.STREAM_SNAPSHOT_SQL))


def test_snapshot_stream_over_many_batches(spark, sf001):
    from pitlane.sources import snapshot

    src = _split_files(spark, f"{sf001}/scored_laps.parquet", 5)
    schema = spark.read.parquet(f"{sf001}/scored_laps.parquet").schema
    run = tempfile.mkdtemp(prefix="snap-run-")

    def initial():
        return spark.read.parquet(f"{sf001}/score_snapshot.parquet").select(*snapshot.SNAPSHOT_COLUMNS)

    scored = laps_stream.stream_files(spark, src, schema, files_per_batch=1)
    laps_stream.run_to_end(laps_stream.run_snapshot_stream(spark, scored, f"{run}/snap", f"{run}/ck", initial))
    assert len(snapshot.versions(spark, f"{run}/snap")) >= 2
    got = spark_rows(snapshot.read_latest(spark, f"{run}/snap"))
    assert_same_rows(got, duck_rows(duck(sf001), stream_jobs.STREAM_SNAPSHOT_SQL))


def _run_with_restart(spark, sf001, build):
    """Stream laps split by lap range over four files: two files, stop, two more, restart."""
    src = f"{sf001}/labelled_laps.parquet"
    laps = spark.read.parquet(src)
    folder = tempfile.mkdtemp(prefix="laps-by-lap-")
    for i, (lo, hi) in enumerate([(0, 10), (11, 20), (21, 35), (36, 1000)]):
        laps.where((F.col("lap") >= lo) & (F.col("lap") <= hi)).coalesce(1).write.parquet(f"{folder}/tmp{i}")
        name = [n for n in os.listdir(f"{folder}/tmp{i}") if n.endswith(".parquet")][0]
        os.link(f"{folder}/tmp{i}/{name}", f"{folder}/{i:03d}.parquet")
    stream_dir = tempfile.mkdtemp(prefix="laps-src-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    for i in range(2):
        os.link(f"{folder}/{i:03d}.parquet", f"{stream_dir}/{i:03d}.parquet")
    for step in range(2):
        if step == 1:
            for i in range(2, 4):
                os.link(f"{folder}/{i:03d}.parquet", f"{stream_dir}/{i:03d}.parquet")
        src_df = laps_stream.stream_files(spark, stream_dir, laps.schema, files_per_batch=1)
        q = laps_stream.write_stream(build(src_df), f"{run}/out", f"{run}/checkpoint")
        laps_stream.run_to_end(q)
    return laps, spark.read.parquet(f"{run}/out")


def test_replay_stream_restart(spark, sf001):
    laps, out = _run_with_restart(spark, sf001, laps_stream.wear_replay_stream)
    got = spark_rows(out.where("kind = 'score'").select(*COLS))
    want = spark_rows(wear.wear_replay_history(laps.dropDuplicates(["vehicle_id", "lap"])))
    assert_same_rows(got, want)


def test_prediction_stream_restart_neither_loses_nor_repeats(spark, sf001):
    from pitlane.plans import model_jobs

    laps, out = _run_with_restart(spark, sf001, lambda df: model_jobs.timeline(spark, sf001, df))
    assert out.count() == laps.count()
    batch = model_jobs.timeline(spark, sf001, laps)
    assert_same_rows(spark_rows(out.select(*batch.columns)), spark_rows(batch))


def test_snapshot_stream_recovers_from_a_broken_write(spark, sf001, tmp_path):
    """A version folder without its success marker neither stops the next write nor is read."""
    from pitlane.sources import snapshot

    root = str(tmp_path / "snap")
    (tmp_path / "snap" / "version=00000001").mkdir(parents=True)
    (tmp_path / "snap" / "version=00000001" / "part-00000.parquet").write_bytes(b"cut off")
    path = f"{sf001}/scored_laps.parquet"
    start = lambda: spark.read.parquet(f"{sf001}/score_snapshot.parquet").select(*snapshot.SNAPSHOT_COLUMNS)
    for _ in range(2):
        scored = laps_stream.stream_files(spark, path, spark.read.parquet(path).schema)
        laps_stream.run_to_end(laps_stream.run_snapshot_stream(spark, scored, root, str(tmp_path / "ck"), start))
    assert snapshot.versions(spark, root) == [1]
    assert_same_rows(spark_rows(snapshot.read_latest(spark, root)), spark_rows(stream_jobs.stream_snapshot(spark, sf001)))
    snapshot.publish(spark, start(), root)
    assert snapshot.versions(spark, root) == [1, 2]
