"""Component stress and cumulative wear scores.

For each lap a component's *stress* is a weighted mean of lap features
normalised to [0, 1] between bounds. Its *wear score* follows, per vehicle
and component in lap order, the capped recurrence

    w[t] = min(0.5, rate * (lap[t] - first_lap + 1)) * (1 + 0.5 * x[t])
    k[t] = min(1, s * k[t-1] + (1 - s) * x[t] + w[t]),   k[0] = x[first row]

The cap makes the recurrence non-linear, so no window sum expresses it. It is
evaluated as a two-level scan that never holds a whole vehicle in one array:
each vehicle's laps are cut into chunks of ``chunk_laps`` laps; every chunk
is folded into a summary ``k -> min(a, b * k + d)`` (that family is closed
under composition); the short list of chunk summaries gives each chunk's
incoming score; and each chunk is folded again from its incoming score. A
car that runs for days therefore spreads over many tasks like any other.

Bounds are either fleet-wide (one aggregate of 14 numbers, inlined as
literals) or per vehicle (a grouped aggregate joined back on the vehicle).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import minmax_normalize, nan_to_null, wear_increment
from pitlane.sources.tables import require_columns
from pitlane.specs import COMPONENT_NAMES, COMPONENTS, WearSettings, scoring_features

DEFAULT_CHUNK_LAPS = 256

SCORE_COLUMNS = ("vehicle_id", "lap", "component", "instant_score", "wear_score")


def bound_aggregates(features: Sequence[str]) -> list[Column]:
    """min and max of each feature, NaN treated as missing, (0, 0) when none."""
    out = []
    for f in features:
        v = nan_to_null(f)
        out.append(F.coalesce(F.min(v), F.lit(0.0)).cast("double").alias(f"{f}__min"))
        out.append(F.coalesce(F.max(v), F.lit(0.0)).cast("double").alias(f"{f}__max"))
    return out


def feature_bounds(laps: DataFrame, features: Sequence[str] | None = None, *, by: Sequence[str] = ()) -> DataFrame:
    """Bounds as rows (``by``..., feature, min_value, max_value)."""
    features = tuple(features or scoring_features(COMPONENTS))
    require_columns(laps, list(by) + list(features), "per-lap table")
    wide = laps.groupBy(*by).agg(*bound_aggregates(features)) if by else laps.agg(*bound_aggregates(features))
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__min").alias("min_value"), F.col(f"{f}__max").alias("max_value"))
        for f in features
    ])
    return wide.select(*by, F.inline(pairs))


def fleet_bounds(laps: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Fleet-wide bounds computed once; the result is 2 numbers per feature."""
    row = laps.agg(*bound_aggregates(features)).collect()[0]
    return {f: (row[f"{f}__min"], row[f"{f}__max"]) for f in features}


def component_stress_columns(components: Mapping[str, Mapping[str, float]], bound_of,
                             value_of=nan_to_null) -> list[tuple[str, Column]]:
    """``(component, instant_score)`` expressions; ``bound_of(feature)`` gives
    (lo, hi) and ``value_of(feature)`` the feature's value (by default the
    column of that name, NaN read as missing)."""
    out = []
    for name, weights in components.items():
        weighted = None
        total = 0.0
        for feature, weight in weights.items():
            lo, hi = bound_of(feature)
            term = F.lit(float(weight)) * minmax_normalize(value_of(feature), lo, hi)
            weighted = term if weighted is None else weighted + term
            total += weight
        score = F.lit(0.0) if total == 0 or weighted is None else weighted / F.lit(total)
        out.append((name, score))
    return out


def _with_bounds(laps: DataFrame, features: Sequence[str], scope: str, vehicle_col: str,
                 bounds: dict[str, tuple[float, float]] | None):
    """Attach what normalisation needs and return a bound lookup."""
    if scope == "fleet":
        b = bounds if bounds is not None else fleet_bounds(laps, features)
        return laps, lambda f: (F.lit(float(b[f][0])), F.lit(float(b[f][1])))
    if scope == "vehicle":
        per_vehicle = laps.groupBy(F.col(vehicle_col).alias("__bv")).agg(*bound_aggregates(features))
        joined = laps.join(per_vehicle, laps[vehicle_col].eqNullSafe(per_vehicle["__bv"]), "left").drop("__bv")
        return joined, lambda f: (F.col(f"{f}__min"), F.col(f"{f}__max"))
    raise ValueError(f"unknown bounds scope {scope!r}; use 'fleet' or 'vehicle'")


def component_stress(laps: DataFrame, *, scope: str = "fleet", max_lap: int | None = None,
                     components: Mapping[str, Mapping[str, float]] = COMPONENTS, vehicle_col: str = "vehicle_id",
                     lap_col: str = "lap", bounds: dict[str, tuple[float, float]] | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Four rows per lap row: (vehicle_id, lap, component, instant_score).

    ``keep`` lists extra input columns to carry along.
    """
    features = scoring_features(components)
    require_columns(laps, [vehicle_col, lap_col, *features], "per-lap table")
    if max_lap is not None:
        laps = laps.where(F.col(lap_col) <= F.lit(max_lap))
    laps, bound_of = _with_bounds(laps, features, scope, vehicle_col, bounds)
    stress = component_stress_columns(components, bound_of)
    per_row = F.array(*[F.struct(F.lit(name).alias("component"), score.alias("instant_score")) for name, score in stress])
    # The order key ties rows of one lap by their feature values, the same way for every component.
    order_key = F.struct(*[nan_to_null(f).alias(f) for f in features])
    return laps.select(
        F.col(vehicle_col).alias("vehicle_id"),
        F.col(lap_col).cast("int").alias("lap"),
        *keep,
        order_key.alias("__order"),
        F.inline(per_row),
    )


def wear_recurrence(stress: DataFrame, settings: WearSettings = WearSettings(), *,
                    chunk_laps: int = DEFAULT_CHUNK_LAPS) -> DataFrame:
    """Run the capped wear recurrence over (vehicle_id, component) in lap order.

    Input: rows of ``component_stress`` (each row, copies included, advances
    the recurrence). Output: the same rows with ``wear_score``.
    """
    s = float(settings.smoothing)
    one_minus_s = 1.0 - s
    rate = float(settings.wear_rate)
    key = ["vehicle_id", "component"]
    rows = stress.where(F.col("lap").isNotNull())

    first = rows.groupBy(F.col("vehicle_id").alias("__fv")).agg(F.min("lap").alias("__first_lap"))
    rows = rows.join(first, rows["vehicle_id"].eqNullSafe(first["__fv"]), "inner").drop("__fv")
    rel = F.col("lap") - F.col("__first_lap") + F.lit(1)
    rows = rows.select(
        *key,
        F.floor((F.col("lap") - F.col("__first_lap")) / F.lit(chunk_laps)).cast("long").alias("__chunk"),
        F.struct(
            F.col("lap"),
            F.col("__order"),
            F.col("instant_score").alias("x"),
            wear_increment(rel, F.col("instant_score"), rate).alias("w"),
        ).alias("item"),
    )
    chunks = rows.groupBy(*key, "__chunk").agg(F.array_sort(F.collect_list("item")).alias("items"))

    # Summary of a chunk: k -> min(a, b * k + d), composed step by step.
    identity = F.struct(F.lit(float("inf")).alias("a"), F.lit(1.0).alias("b"), F.lit(0.0).alias("d"))

    def compose(acc, e):
        c = F.lit(one_minus_s) * e["x"] + e["w"]
        return F.struct(
            F.least(F.lit(1.0), F.lit(s) * acc["a"] + c).alias("a"),
            (F.lit(s) * acc["b"]).alias("b"),
            (F.lit(s) * acc["d"] + c).alias("d"),
        )

    summaries = chunks.select(
        *key,
        F.struct(
            F.col("__chunk").alias("chunk"),
            F.aggregate("items", identity, compose).alias("f"),
            F.col("items")[0]["x"].alias("first_x"),
        ).alias("summary"),
    )

    # Incoming score of each chunk: the first chunk starts from its first stress value.
    def carry(acc, e):
        k_in = F.coalesce(acc["k"], e["first_x"])
        k_out = F.least(e["f"]["a"], e["f"]["b"] * k_in + e["f"]["d"])
        return F.struct(
            k_out.alias("k"),
            F.concat(acc["out"], F.array(F.struct(e["chunk"].alias("chunk"), k_in.alias("k_in")))).alias("out"),
        )

    start = F.struct(F.lit(None).cast("double").alias("k"),
                     F.array().cast("array<struct<chunk:bigint,k_in:double>>").alias("out"))
    incoming = (
        summaries.groupBy(*key)
        .agg(F.array_sort(F.collect_list("summary")).alias("summaries"))
        .select(*key, F.inline(F.aggregate("summaries", start, carry)["out"]))
        .withColumnRenamed("chunk", "__chunk")
    )

    def step(acc, e):
        prev = F.coalesce(acc["k"], e["x"])
        k = F.least(F.lit(1.0), F.lit(s) * prev + F.lit(one_minus_s) * e["x"] + e["w"])
        return F.struct(
            k.alias("k"),
            F.concat(acc["out"], F.array(F.struct(e["lap"].alias("lap"), e["x"].alias("instant_score"),
                                                  k.alias("wear_score"), F.size(acc["out"]).alias("__pos")))).alias("out"),
        )

    # A null-safe condition keeps Spark from inferring not-null filters on one
    # side only, so both uses of ``chunks`` plan alike and share one shuffle.
    inc = incoming.select(*[F.col(c).alias(f"__in_{c}") for c in key + ["__chunk"]], "k_in")
    cond = [chunks[c].eqNullSafe(inc[f"__in_{c}"]) for c in key + ["__chunk"]]
    scored = chunks.join(inc, cond, "inner")
    out_type = "array<struct<lap:int,instant_score:double,wear_score:double,__pos:int>>"
    init = F.struct(F.col("k_in").alias("k"), F.array().cast(out_type).alias("out"))
    return scored.select(
        "vehicle_id",
        "component",
        F.col("__chunk"),
        F.inline(F.aggregate("items", init, step)["out"]),
    )


def wear_scores(laps: DataFrame, *, scope: str = "fleet", max_lap: int | None = None,
                settings: WearSettings = WearSettings(), vehicle_col: str = "vehicle_id", lap_col: str = "lap",
                bounds: dict[str, tuple[float, float]] | None = None,
                chunk_laps: int = DEFAULT_CHUNK_LAPS, ordered_output: bool = False) -> DataFrame:
    """Wear scores: four rows per lap row (vehicle_id, lap, component, instant_score, wear_score).

    ``scope='fleet'`` normalises with bounds over all rows scored,
    ``scope='vehicle'`` with each vehicle's own; ``max_lap`` first keeps laps
    up to and including that lap. With ``ordered_output`` the rows keep the
    recurrence position (``__chunk``, ``__pos``) for ordered follow-ups.
    """
    stress = component_stress(laps, scope=scope, max_lap=max_lap, components=settings.components,
                              vehicle_col=vehicle_col, lap_col=lap_col, bounds=bounds)
    scored = wear_recurrence(stress, settings, chunk_laps=chunk_laps)
    if ordered_output:
        return scored
    return scored.select(*SCORE_COLUMNS)


def latest_wear(ordered_scores: DataFrame) -> DataFrame:
    """Per (vehicle, component) the score of the last row at the highest lap."""
    last = F.max_by(F.struct("lap", "wear_score"), F.struct("__chunk", "__pos"))
    return (
        ordered_scores.groupBy("vehicle_id", "component")
        .agg(last.alias("last"))
        .select("vehicle_id", "component", F.col("last.lap").alias("lap"), F.col("last.wear_score").alias("wear_score"))
    )


def most_worn_component(latest: DataFrame, names: Sequence[str] = COMPONENT_NAMES) -> DataFrame:
    """Per vehicle the component with the highest latest wear; ties go to the earlier component."""
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("component"))
    best = F.max_by(F.struct("lap", "component", "wear_score"), F.struct(F.col("wear_score"), -position))
    return (
        latest.groupBy("vehicle_id").agg(best.alias("best"))
        .select("vehicle_id", F.col("best.lap").alias("lap"), F.col("best.component").alias("component"),
                F.col("best.wear_score").alias("wear_score"))
    )


def wear_trend(ordered_scores: DataFrame, *, last_rows: int = 3, threshold: float = 0.01) -> DataFrame:
    """Direction over the last ``last_rows`` rows per (vehicle, component).

    ``delta`` is the last score minus the first of those rows; ``up`` above the
    threshold, ``down`` below its negative, else ``stable``. Fewer than two
    rows give nulls. The ``row_number() <= k`` filter plans as a group limit
    that already keeps only k rows per group before the shuffle.
    """
    pos = [F.col("__chunk").desc(), F.col("__pos").desc()]
    tail = ordered_scores.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("vehicle_id", "component").orderBy(*pos))
    ).where(F.col("__rn") <= last_rows)
    agg = tail.groupBy("vehicle_id", "component").agg(
        F.max_by("wear_score", F.col("__rn")).alias("first_score"),
        F.min_by("wear_score", F.col("__rn")).alias("last_score"),
        F.count(F.lit(1)).alias("n"),
    )
    delta = F.when(F.col("n") >= 2, F.col("last_score") - F.col("first_score"))
    return agg.select(
        "vehicle_id",
        "component",
        delta.alias("delta"),
        F.when(delta > threshold, F.lit("up")).when(delta < -threshold, F.lit("down"))
        .when(delta.isNotNull(), F.lit("stable")).alias("trend"),
    )


def component_series(ordered_scores: DataFrame) -> DataFrame:
    """Per (vehicle, component) the lap-ordered list of (lap, wear_score)."""
    item = F.struct(F.col("__chunk"), F.col("__pos"), F.col("lap"), F.col("wear_score"))
    return ordered_scores.groupBy("vehicle_id", "component").agg(
        F.transform(F.array_sort(F.collect_list(item)),
                    lambda e: F.struct(e["lap"].alias("lap"), e["wear_score"].alias("wear_score"))).alias("series")
    )


def relative_lap(laps: DataFrame, *, vehicle_col: str = "vehicle_id", lap_col: str = "lap") -> DataFrame:
    """``lap - first lap of the vehicle + 1``; gaps count, so it is no row number."""
    first = laps.groupBy(F.col(vehicle_col).alias("__rv")).agg(F.min(lap_col).alias("__first"))
    return (
        laps.join(first, laps[vehicle_col].eqNullSafe(first["__rv"]), "left")
        .withColumn("relative_lap", (F.col(lap_col) - F.col("__first") + F.lit(1)).cast("int"))
        .drop("__rv", "__first")
    )


def running_bounds(laps: DataFrame, features: Sequence[str], *, chunk_laps: int = DEFAULT_CHUNK_LAPS) -> DataFrame:
    """``laps`` (vehicle_id, lap, features) with ``bounds``: each feature's min and max over the vehicle's laps so far.

    The running values of a car are taken over its chunks of laps first and then inside each chunk, so that no
    task gets more of a car than its chunks' bounds.
    """
    chunk = F.floor(F.col("lap") / chunk_laps)
    before = Window.partitionBy("v").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    limits = [(fn, f, f"{kind}_{f}") for f in features for kind, fn in (("lo", F.min), ("hi", F.max))]
    chunks = (laps.groupBy(F.col("vehicle_id").alias("v"), chunk.alias("c")).agg(*[fn(f).alias(name) for fn, f, name in limits])
              .select("v", "c", *[fn(name).over(before).alias(name) for fn, _, name in limits]))
    so_far = Window.partitionBy("vehicle_id", "c").orderBy("lap").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pick = {"lo": F.least, "hi": F.greatest}
    return laps.join(chunks, F.col("vehicle_id").eqNullSafe(F.col("v")) & (chunk == F.col("c"))).select(
        *laps.columns,
        F.struct(*[F.coalesce(pick[name[:2]](fn(f).over(so_far), F.col(name)), F.lit(0.0)).alias(name)
                   for fn, f, name in limits]).alias("bounds"))


def wear_replay_history(laps: DataFrame, *, settings: WearSettings = WearSettings(),
                        vehicle_col: str = "vehicle_id", lap_col: str = "lap",
                        chunk_laps: int = DEFAULT_CHUNK_LAPS) -> DataFrame:
    """Scores a live viewer saw: the row at lap n scored over its vehicle's rows
    with lap <= n, with bounds from those rows.

    Bounds only widen, so a car's laps fall into stretches of equal bounds.
    Each stretch scores the laps up to its last one once, with its bounds, and
    keeps the scores of its own laps. Stretches are scored like cars, in
    chunks of laps, so no array holds a whole car. New extremes grow rare as a
    car goes on: a car with many laps has few stretches for its length.
    """
    components = settings.components
    features = scoring_features(components)
    require_columns(laps, [vehicle_col, lap_col, *features], "per-lap table")
    clean = laps.where(F.col(lap_col).isNotNull()).select(
        F.col(vehicle_col).alias("vehicle_id"), F.col(lap_col).cast("int").alias("lap"),
        *[nan_to_null(f).alias(f) for f in features])
    stretches = (running_bounds(clean, features, chunk_laps=chunk_laps).groupBy(F.col("vehicle_id").alias("v"), "bounds")
                 .agg(F.min("lap").alias("start"), F.max("lap").alias("end")))
    views = clean.join(stretches, F.col("vehicle_id").eqNullSafe(F.col("v")) & (F.col("lap") <= F.col("end")))
    stress = component_stress_columns(components, lambda f: (F.col(f"bounds.lo_{f}"), F.col(f"bounds.hi_{f}")))
    scored = wear_recurrence(views.select(
        F.struct("v", "start").alias("vehicle_id"), "lap", F.struct(*features).alias("__order"),
        F.inline(F.array(*[F.struct(F.lit(name).alias("component"), x.alias("instant_score")) for name, x in stress]))),
        settings, chunk_laps=chunk_laps)
    return scored.where(F.col("lap") >= F.col("vehicle_id.start")).select(
        F.col("vehicle_id.v").alias("vehicle_id"), *SCORE_COLUMNS[1:])
