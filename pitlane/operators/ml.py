"""Failure-risk models: feature selection, split, scaling, training, scoring.

Models are MLlib pipelines: a ``SQLTransformer`` that imputes and scales
(fitted statistics compiled into its statement, so it saves with the model),
a ``VectorAssembler`` and a classifier. Scoring is a map over rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.columns import hash_uniform
from pitlane.operators.network import NetworkClassifier
from pitlane.operators.scores import classification_metrics, exact_auc
from pitlane.specs import COMPONENT_NAMES, NON_FEATURE_COLUMNS, TrainingConfig

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
                 T.BooleanType)

SPLIT_BUCKETS = 1024


def feature_columns(df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS) -> list[str]:
    """Numeric and boolean columns in schema order, keys and labels excluded."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]
    if not names:
        raise ValueError("no numeric feature columns left after excluding keys and labels")
    return names


def component_labels(df: DataFrame, components: Sequence[str] = COMPONENT_NAMES) -> DataFrame:
    """One 0/1 label per component from ``failed_component`` (else ``failure_component``)."""
    if "failed_component" in df.columns:
        source = "failed_component"
    elif "failure_component" in df.columns:
        source = "failure_component"
    else:
        raise ValueError("labels need a failed_component or failure_component column")
    return df.withColumns({f"{c}_label": F.col(source).eqNullSafe(F.lit(c)).cast("int") for c in components})


def stratified_split(df: DataFrame, label: str, *, test_size: float = 0.2, seed: int = 42,
                     buckets: int = SPLIT_BUCKETS) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each class's share.

    Within each class of n rows exactly ``floor(test_size * n + 0.5)`` rows
    are test rows. Which rows depends only on the seed and row content: equal
    rows collapse to one row with a count, each distinct row gets a hash draw,
    and rows are taken in draw order until the class quota is met. The draw
    is uniform, so cutting it into ``buckets`` ranges gives even groups: a
    small table of per-range counts finds the range where the quota is
    reached, and rows are ordered within their range only.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    distinct = distinct.withColumn("__h", hash_uniform(seed, *cols, salt="split")).withColumn(
        "__bucket", F.floor(F.col("__h") * F.lit(buckets)).cast("int"))
    per_bucket = distinct.groupBy(label, "__bucket").agg(F.sum("__copies").alias("__in_bucket"))
    by_class = Window.partitionBy(label)
    per_bucket = per_bucket.select(
        label, "__bucket",
        F.coalesce(F.sum("__in_bucket").over(by_class.orderBy("__bucket")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.floor(F.lit(float(test_size)) * F.sum("__in_bucket").over(by_class) + F.lit(0.5)).alias("__quota"),
    )
    # The counts are few whatever the input; without the hint, the rows may be the side that is gathered and broadcast.
    ranked = distinct.join(F.broadcast(per_bucket), [label, "__bucket"], "inner")
    within = Window.partitionBy(label, "__bucket").orderBy("__h", *cols).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("__start", F.col("__before") + F.coalesce(F.sum("__copies").over(within), F.lit(0)))
    n_test = F.least(F.col("__copies"), F.greatest(F.lit(0), F.col("__quota") - F.col("__start")))
    expanded = ranked.select(
        *cols,
        F.explode(F.array(
            F.struct(F.lit("test").alias("split"), n_test.alias("n")),
            F.struct(F.lit("train").alias("split"), (F.col("__copies") - n_test).alias("n")),
        )).alias("__part"),
    )
    return expanded.select(*cols, F.col("__part.split").alias("split"),
                           F.explode(F.array_repeat(F.lit(1), F.col("__part.n").cast("int"))).alias("__copy")
                           ).drop("__copy")


def fit_standardizer(train: DataFrame, features: Sequence[str], *, with_count: bool = False):
    """Mean over non-null values and population deviation per feature; a zero
    or undefined deviation scales by 1, and a feature with no values has mean 0.
    Returns 2 numbers per feature (and the row count, if asked, from the same
    pass)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in features:
        v = F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double"))
        aggs += [F.avg(v).alias(f"{f}__mean"), F.stddev_pop(v).alias(f"{f}__sd")]
    row = train.agg(*aggs).collect()[0]
    out = {}
    for f in features:
        mean = row[f"{f}__mean"]
        sd = row[f"{f}__sd"]
        mean = 0.0 if mean is None else float(mean)
        scale = 1.0 if sd is None or sd == 0 else float(sd)
        out[f] = (mean, scale)
    return (out, int(row["__rows"])) if with_count else out


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def preparation_stage(stats: dict[str, tuple[float, float]], scale: bool) -> SQLTransformer:
    """Impute each feature with its training mean and optionally z-scale it.

    The statistics are literals of the statement, so the stage is saved and
    loaded with the model and needs no fitting at scoring time.
    """
    exprs = []
    for f, (mean, sd) in stats.items():
        v = f"CASE WHEN {_quote(f)} IS NULL OR isnan(CAST({_quote(f)} AS DOUBLE)) THEN CAST({mean!r} AS DOUBLE) " \
            f"ELSE CAST({_quote(f)} AS DOUBLE) END"
        if scale:
            v = f"(({v}) - CAST({mean!r} AS DOUBLE)) / CAST({sd!r} AS DOUBLE)"
        exprs.append(f"{v} AS {_quote('__f_' + f)}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def make_classifier(config: TrainingConfig, n_features: int, label: str):
    if config.model_type == "random_forest":
        return RandomForestClassifier(
            featuresCol="__features", labelCol=label, numTrees=config.num_trees, maxDepth=config.max_depth,
            # A node splits only if each side keeps half the minimum, i.e. the node has at least the minimum.
            minInstancesPerNode=max(1, config.min_rows_to_split // 2), featureSubsetStrategy="sqrt",
            seed=config.seed,
            # Grow more nodes per pass over the data, and keep each row's node
            # ids cached (checkpointed to the session's checkpoint folder).
            maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10)
    if config.model_type == "mlp":
        return NetworkClassifier([n_features, *config.hidden_layers, 2], label, config.max_iter, config.seed)
    raise ValueError(f"unknown model type {config.model_type!r}; use 'random_forest' or 'mlp'")


@dataclass
class TrainedModel:
    """A fitted pipeline with what scoring and reporting need."""

    pipeline: PipelineModel
    features: list[str]
    label: str
    config: TrainingConfig
    metrics: dict
    trained: bool = True

    def manifest(self) -> dict:
        return {"features": self.features, "label": self.label, "config": asdict(self.config),
                "metrics": self.metrics, "trained": self.trained}


def probability_of_one(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def probability_metrics(rows: DataFrame) -> dict:
    """Positive-class metrics and exact AUC of rows (label, probability)."""
    m = classification_metrics(rows, "label", "probability").collect()[0].asDict()
    return {**m, **exact_auc(rows, "label", "probability").collect()[0].asDict()}


def evaluate(scored: DataFrame, label: str) -> dict:
    """Positive-class metrics and exact AUC of scored test rows."""
    rows = scored.select(F.col(label).cast("int").alias("label"), probability_of_one(scored).alias("probability"))
    rows = rows.cache()
    metrics = probability_metrics(rows)
    rows.unpersist()
    return metrics


def fit_pipeline(train: DataFrame, label: str, config: TrainingConfig,
                 features: Sequence[str]) -> tuple[PipelineModel, int]:
    """Impute (and optionally scale) by the training rows and fit; also gives their number."""
    stats, train_rows = fit_standardizer(train, features, with_count=True)
    prep = preparation_stage(stats, config.scale)
    assembler = VectorAssembler(inputCols=[f"__f_{f}" for f in features], outputCol="__features")
    # The classifier scans its input several times; give it the
    # assembled vectors once, cached, and compose the fitted stages.
    # Declaring the label as two-valued keeps two classes (and two
    # probabilities) even when the training rows hold only one of them.
    binary = {"ml_attr": {"type": "nominal", "name": label, "vals": ["0", "1"]}}
    vectors = assembler.transform(prep.transform(train)).select(
        "__features", F.col(label).cast("double").alias(label, metadata=binary))
    # Each pass makes every partition send statistics of all open tree nodes (or network weights), however few rows
    # it has. One partition for each core keeps that from growing with the input.
    vectors = vectors.coalesce(max(1, train.sparkSession.sparkContext.defaultParallelism)).cache()
    try:
        fitted = make_classifier(config, len(features), label).fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[prep, assembler, fitted]), train_rows


def train_classifier(laps: DataFrame, label: str, config: TrainingConfig = TrainingConfig(), *,
                     features: Sequence[str] | None = None) -> TrainedModel:
    """Split, impute (and optionally scale), fit and evaluate one classifier."""
    features = list(features or feature_columns(laps))
    split = stratified_split(laps.where(F.col(label).isNotNull()), label, test_size=config.test_size,
                             seed=config.seed).cache()
    try:
        model, train_rows = fit_pipeline(split.where(F.col("split") == "train"), label, config, features)
        metrics = evaluate(model.transform(split.where(F.col("split") == "test")), label)
        metrics.update(train_rows=train_rows, test_rows=metrics["rows"])
    finally:
        split.unpersist()
    return TrainedModel(model, features, label, config, metrics)


def spread(laps: DataFrame) -> DataFrame:
    """The laps dealt over all cores.

    Scoring a lap takes far longer than reading it, and one task reads a whole row group of a Parquet file.
    """
    return laps.repartition(2 * max(1, laps.sparkSession.sparkContext.defaultParallelism))


def score_probability(model: TrainedModel, laps: DataFrame, out: str) -> DataFrame:
    """Append ``out`` = 100 x P(class 1), unrounded; only feature columns are read."""
    scored = model.pipeline.transform(laps)
    keep = laps.columns
    return scored.select(*keep, (probability_of_one(scored) * F.lit(100.0)).alias(out))


def round_percent(c: Column) -> Column:
    """Round to two decimals the way NumPy does: ``rint(x * 100) / 100``."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def feature_importances(model: TrainedModel) -> list[tuple[str, float]]:
    """(feature, importance) of a fitted forest; importances sum to 1."""
    forest = model.pipeline.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return list(zip(model.features, [float(v) for v in values]))
