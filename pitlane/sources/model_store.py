"""Saving and loading model bundles.

A bundle is a folder holding the fitted pipeline (``pipeline/``) and a JSON
manifest (``manifest/``) with feature names, label, settings and metrics. A
component bundle holds one bundle per trained component and a manifest that
lists every component, trained or not. Both are written with Spark, so the
folder may live on any file system the cluster can reach.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

from pitlane.operators.ml import TrainedModel
from pitlane.specs import TrainingConfig


class ModelNotFoundError(FileNotFoundError):
    """No saved model at the given location."""


def write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    text = json.dumps(manifest, sort_keys=True, default=float)
    spark.createDataFrame([(text,)], "manifest string").coalesce(1).write.mode("overwrite").text(path)


def read_manifest(spark: SparkSession, path: str) -> dict:
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as err:
        raise ModelNotFoundError(f"no model manifest at {path}") from err
    if not rows:
        raise ModelNotFoundError(f"empty model manifest at {path}")
    return json.loads("".join(r[0] for r in rows))


def save_model(spark: SparkSession, model: TrainedModel, path: str) -> str:
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    write_manifest(spark, f"{path}/manifest", model.manifest())
    _LOADED[path] = model
    return path


# Bundles already loaded by this process, by location: scoring jobs load a
# model once and reuse it.
_LOADED: dict[str, TrainedModel] = {}


def load_model(spark: SparkSession, path: str, *, reuse: bool = True) -> TrainedModel:
    """Load a bundle; a location without one is an error."""
    if reuse and path in _LOADED:
        return _LOADED[path]
    manifest = read_manifest(spark, f"{path}/manifest")
    try:
        pipeline = PipelineModel.load(f"{path}/pipeline")
    except Exception as err:
        raise ModelNotFoundError(f"no fitted pipeline at {path}/pipeline") from err
    config = TrainingConfig(**{k: tuple(v) if isinstance(v, list) else v for k, v in manifest["config"].items()})
    model = TrainedModel(pipeline, list(manifest["features"]), manifest["label"], config, manifest["metrics"],
                         manifest.get("trained", True))
    if reuse:
        _LOADED[path] = model
    return model


def save_component_models(spark: SparkSession, models: dict[str, TrainedModel | None], metrics: dict[str, dict],
                          features: list[str], path: str) -> str:
    """Save each trained component's bundle and a manifest of all components."""
    for name, model in models.items():
        if model is not None:
            save_model(spark, model, f"{path}/{name}")
    write_manifest(spark, f"{path}/manifest", {
        "components": list(models), "trained": [n for n, m in models.items() if m is not None],
        "features": features, "metrics": metrics,
    })
    return path


def load_component_models(spark: SparkSession, path: str, *, reuse: bool = True) -> dict[str, TrainedModel | None]:
    """Load every component listed in the manifest; untrained ones map to None."""
    manifest = read_manifest(spark, f"{path}/manifest")
    trained = set(manifest["trained"])
    return {name: (load_model(spark, f"{path}/{name}", reuse=reuse) if name in trained else None)
            for name in manifest["components"]}
