"""Command-line entry points, run in-process against the test session."""

import json
import os
import subprocess
import sys

import pytest

from pitlane import cli
from pitlane.plans import model_jobs
from pitlane.sources import model_store, snapshot


def _last_json(capsys):
    out = capsys.readouterr().out.strip().splitlines()
    return json.loads(out[-1])


@pytest.mark.parametrize("suffix", ["", ".csv"])
def test_score_wear_command(spark, sf001, tmp_path, capsys, suffix):
    out = str(tmp_path / f"wear{suffix}")
    assert cli.main(["score-wear", "--dataset", f"{sf001}/labelled_laps.parquet", "--output", out,
                     "--smoothing", "0.5"]) == 0
    result = _last_json(capsys)
    assert result["written"] == out
    assert result["rows"] == 4 * spark.read.parquet(f"{sf001}/labelled_laps.parquet").count()


def test_score_wear_rejects_smoothing_out_of_range(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="smoothing"):
        cli.main(["score-wear", "--dataset", f"{sf001}/labelled_laps.parquet", "--output",
                  str(tmp_path / "w"), "--smoothing", "0.995"])


def test_score_wear_fails_on_missing_feature(spark, tmp_path):
    from pitlane.sources.tables import MissingColumnsError

    path = str(tmp_path / "thin.parquet")
    spark.createDataFrame([("V", 1, 100.0)], "vehicle_id string, lap int, speed_mean double").write.parquet(path)
    with pytest.raises(MissingColumnsError):
        cli.main(["score-wear", "--dataset", path, "--output", str(tmp_path / "w")])


def test_ingest_and_upload_commands(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "features")
    assert cli.main(["ingest", "--data", sf001, "--output", out]) == 0
    assert _last_json(capsys)["written"] == out
    features = spark.read.parquet(out)
    assert "meta_event" in features.columns and features.count() > 0
    up = str(tmp_path / "upload")
    assert cli.main(["ingest-upload", "--file", f"{sf001}/telemetry_wide.parquet", "--output", up]) == 0
    assert spark.read.parquet(up).where("dnf_flag = 0").count() == spark.read.parquet(up).count()


def test_train_infer_publish_commands(spark, sf001, tmp_path, capsys):
    model, out, unlabelled, published = (str(tmp_path / n) for n in ("model", "scores", "unlabelled", "snapshot"))
    laps = spark.read.parquet(f"{sf001}/labelled_laps.parquet")
    assert cli.main(["train", "--dataset", f"{sf001}/labelled_laps.parquet", "--output", model]) == 0
    assert 0.0 <= _last_json(capsys)["metrics"]["auc"] <= 1.0
    laps.drop("dnf_flag", "STATUS", "failed_component", "failure_component", "failure_lap").write.parquet(unlabelled)
    # Another process scores with what is on disk, not with the model in memory.
    code = "import sys; from pitlane import cli; sys.exit(cli.main(sys.argv[1:]))"
    spark_free = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    subprocess.run([sys.executable, "-c", code, "infer", "--dataset", unlabelled, "--model", model, "--output", out],
                   check=True, env=spark_free, cwd=os.path.dirname(os.path.dirname(cli.__file__)), timeout=300)
    here = model_jobs.score_laps(model_store.load_model(spark, model), laps).select("vehicle_id", "lap", "dnf_score")
    there = spark.read.parquet(out).select("vehicle_id", "lap", "dnf_score")
    assert there.count() == laps.count() and here.exceptAll(there).count() == 0
    for extra in ([], ["--model", model]):
        assert cli.main(["publish", "--data", sf001, "--snapshot", published, *extra]) == 0
        assert _last_json(capsys)["vehicles"] > 0
    assert snapshot.versions(spark, published) == [1, 2]


def test_score_wear_on_empty_input_writes_empty_table(spark, sf001, tmp_path, capsys):
    empty = str(tmp_path / "empty.parquet")
    spark.read.parquet(f"{sf001}/labelled_laps.parquet").limit(0).write.parquet(empty)
    assert cli.main(["score-wear", "--dataset", empty, "--output", str(tmp_path / "w")]) == 0
    assert _last_json(capsys)["rows"] == 0
