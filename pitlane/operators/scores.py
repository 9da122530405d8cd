"""Operators over stored model scores: current rows, latest per car, risk,
metrics and the publishable snapshot.

A stored score table may hold a lap several times: rescoring appends the lap
again with a later ``scored_at``. The *current* row of a (car, lap) is the
one scored last. Cars are ids with outer white space removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import is_alert, riskiest_component, risk_band
from pitlane.specs import COMPONENT_NAMES

PROB_COLUMNS = tuple(f"{c}_failure_prob" for c in COMPONENT_NAMES)


def car_id(c: str | Column = "vehicle_id") -> Column:
    """Vehicle id with outer white space removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def current_scores(scored: DataFrame) -> DataFrame:
    """One row per (car, lap): the row with the latest ``scored_at``.

    A single grouped ``max`` over a struct led by ``scored_at`` keeps the
    choice deterministic and aggregates partially before the shuffle.
    """
    cols = [c for c in scored.columns if c not in ("vehicle_id", "lap")]
    order = ["scored_at"] + [c for c in cols if c != "scored_at"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("best")
    return (
        scored.groupBy(car_id().alias("vehicle_id"), F.col("lap"))
        .agg(best)
        .select("vehicle_id", "lap", *[F.col("best")[c].alias(c) for c in cols])
    )


def latest_scores(scored: DataFrame) -> DataFrame:
    """One row per car: the current row of its highest lap.

    The highest lap's latest row is the maximum of (lap, scored_at, ...), so
    this is one grouped aggregate straight over the stored rows.
    """
    cols = [c for c in scored.columns if c not in ("vehicle_id",)]
    order = ["lap", "scored_at"] + [c for c in cols if c not in ("lap", "scored_at")]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("best")
    return (
        scored.where(F.col("lap").isNotNull())
        .groupBy(car_id().alias("vehicle_id"))
        .agg(best)
        .select("vehicle_id", *[F.col("best")[c].alias(c) for c in cols])
    )


def with_risk_band(df: DataFrame, percent_col: str = "dnf_score", out: str = "risk_level") -> DataFrame:
    return df.withColumn(out, risk_band(percent_col))


def with_riskiest_component(df: DataFrame, prob_cols: Sequence[str] = PROB_COLUMNS,
                            names: Sequence[str] = COMPONENT_NAMES) -> DataFrame:
    best = riskiest_component(list(prob_cols), names)
    return df.withColumn("__best", best).select(
        *df.columns,
        F.col("__best.name").alias("predicted_component"),
        F.col("__best.value").alias("max_component_prob"),
    )


def component_alerts(latest: DataFrame) -> DataFrame:
    """Cars whose riskiest component on the latest lap is above the alert level."""
    ranked = with_riskiest_component(latest)
    return ranked.where(is_alert("max_component_prob")).select(
        "vehicle_id", "lap",
        F.col("predicted_component").alias("component"),
        F.col("max_component_prob").alias("probability"),
    )


def snapshot_rows(latest: DataFrame) -> DataFrame:
    """The publishable form of latest rows: id, lap, score, status, time."""
    status = F.col("STATUS") if "STATUS" in latest.columns else F.lit(None).cast("string")
    return latest.select(
        "vehicle_id", F.col("lap").cast("int").alias("lap"), F.col("dnf_score").cast("double").alias("dnf_score"),
        status.cast("string").alias("status"), F.col("scored_at").alias("updated_at"),
    )


def classification_metrics(df: DataFrame, label_col: str = "label", prob_col: str = "probability",
                           threshold: float = 0.5) -> DataFrame:
    """Positive-class precision, recall and F1, accuracy, support and rows.

    Class 1 is predicted when the probability is above ``threshold``; a zero
    divisor gives 0.
    """
    label = F.col(label_col)
    pred = (F.col(prob_col) > F.lit(threshold)).cast("int")
    counts = df.agg(
        F.sum(F.when((pred == 1) & (label == 1), 1).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when((pred == 1) & (label != 1), 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when((pred != 1) & (label == 1), 1).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(pred == label, 1).otherwise(0)).cast("long").alias("correct"),
        F.sum(F.when(label == 1, 1).otherwise(0)).cast("long").alias("support"),
        F.count(F.lit(1)).alias("rows"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        ratio(F.col("correct"), F.col("rows")).alias("accuracy"),
        F.coalesce(F.col("support"), F.lit(0)).alias("support"),
        F.col("rows"),
    )


def exact_auc(df: DataFrame, label_col: str = "label", score_col: str = "score", *, buckets: int = 256) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    AUC is the share of (positive, negative) pairs ranked correctly. Rows are
    first collapsed to distinct scores with positive and negative counts, so a
    score shared by many rows costs one row. Distinct scores are then cut into
    ``buckets`` ranges at approximate quantiles: a window over the few bucket
    totals gives the negatives below each range, and a window partitioned by
    range gives the negatives below each score inside it. No step needs one
    task to see every score.
    """
    label = F.col(label_col).cast("int")
    scores = (
        df.where(F.col(score_col).isNotNull() & label.isNotNull())
        .groupBy(F.col(score_col).cast("double").alias("score"))
        .agg(F.sum(F.when(label == 1, 1).otherwise(0)).cast("double").alias("pos"),
             F.sum(F.when(label == 1, 0).otherwise(1)).cast("double").alias("neg"))
    )
    fractions = [i / buckets for i in range(1, buckets)]
    cuts_row = scores.agg(F.percentile_approx("score", fractions, 10000).alias("cuts")).collect()[0]
    cuts = sorted(set(cuts_row["cuts"] or []))
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucketed = scores.withColumn("bucket", F.size(F.filter(cut_array, lambda c: c < F.col("score"))))
    totals = bucketed.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg"))
    totals = totals.withColumn(
        "neg_before_bucket",
        F.coalesce(F.sum("bucket_neg").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0.0)),
    )
    inner = bucketed.withColumn(
        "neg_before",
        F.coalesce(F.sum("neg").over(Window.partitionBy("bucket").orderBy("score")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
    )
    joined = inner.join(totals.select("bucket", "neg_before_bucket"), "bucket")
    credit = F.col("pos") * (F.col("neg_before_bucket") + F.col("neg_before") + F.lit(0.5) * F.col("neg"))
    agg = joined.agg(F.sum(credit).alias("credit"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return agg.select(
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("credit") / (F.col("p") * F.col("n"))).alias("auc"),
        F.coalesce(F.col("p"), F.lit(0.0)).cast("long").alias("positives"),
        F.coalesce(F.col("n"), F.lit(0.0)).cast("long").alias("negatives"),
    )


def current_dnf_rows(scored: DataFrame) -> DataFrame:
    """Current rows that carry a DNF score, as (label, probability)."""
    return (
        current_scores(scored)
        .where(F.col("dnf_score").isNotNull())
        .select(F.col("dnf_flag").alias("label"), (F.col("dnf_score") / F.lit(100.0)).alias("probability"),
                F.col("dnf_score").alias("score"))
    )
