"""Labelled training sets: failure plans, healthy laps, failure labels and
the drift a failing component leaves in lap features.

Every random draw is a hash of (seed, vehicle, lap, column), so a training
set is the same on any number of partitions or executors, and a vehicle
table of any size expands to laps without passing through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import hash_int, hash_normal, hash_uniform
from pitlane.specs import COMPONENT_NAMES

FAILURE_HORIZON = 3

LABEL_COLUMNS = ("failure_component", "failure_lap", "STATUS", "dnf_flag", "failed_component")


def sample_failure_plan(vehicles: DataFrame, *, min_laps: int = 10, max_laps: int = 50, failure_rate: float = 0.3,
                        seed: int = 42, components: Sequence[str] = COMPONENT_NAMES,
                        vehicle_col: str = "vehicle_id") -> DataFrame:
    """Per vehicle: lap count, whether it fails, in which component and on which lap.

    ``n_laps`` is uniform in [min_laps, max_laps]; a vehicle fails with
    probability ``failure_rate`` in a uniformly chosen component; the failure
    lap is ``floor(n (0.8 + 0.2 u))`` with probability 0.7, else uniform in
    [floor(n / 2), n].
    """
    v = F.col(vehicle_col)
    n = hash_int(seed, min_laps, max_laps, v, salt="n_laps")
    failing = hash_uniform(seed, v, salt="failing") < F.lit(float(failure_rate))
    comp = F.element_at(F.array(*[F.lit(c) for c in components]), hash_int(seed, 1, len(components), v, salt="component"))
    late = F.floor(n * (F.lit(0.8) + F.lit(0.2) * hash_uniform(seed, v, salt="late"))).cast("int")
    spread = hash_int(seed, F.floor(n / F.lit(2)).cast("int"), n, v, salt="spread")
    lap = F.when(hash_uniform(seed, v, salt="mode") < F.lit(0.7), late).otherwise(spread)
    return vehicles.select(v.alias("vehicle_id")).distinct().select(
        "vehicle_id",
        n.alias("n_laps"),
        failing.alias("failing"),
        F.when(failing, comp).alias("failure_component"),
        F.when(failing, lap).cast("int").alias("failure_lap"),
    )


def sample_gearbox_plan(vehicles: DataFrame, *, target_rows: int, samples_per_lap: int = 100, signals: int = 9,
                        failure_rate: float = 0.3, seed: int = 42, vehicle_col: str = "vehicle_id") -> DataFrame:
    """The gearbox-only plan of raw-feed sets: every vehicle runs
    ``(target_rows div (samples * signals)) div vehicles`` laps, and a failing
    vehicle's gearbox fails on ``max(1, floor(n (0.7 + 0.3 u)))``."""
    ids = vehicles.select(F.col(vehicle_col).alias("vehicle_id")).distinct()
    count = ids.count()
    n_laps = max(1, (target_rows // (samples_per_lap * signals)) // max(1, count))
    v = F.col("vehicle_id")
    failing = hash_uniform(seed, v, salt="failing") < F.lit(float(failure_rate))
    lap = F.greatest(F.lit(1), F.floor(F.lit(n_laps) * (F.lit(0.7) + F.lit(0.3) * hash_uniform(seed, v, salt="late"))))
    return ids.select(
        "vehicle_id", F.lit(n_laps).alias("n_laps"), failing.alias("failing"),
        F.when(failing, F.lit("gearbox")).alias("failure_component"),
        F.when(failing, lap).cast("int").alias("failure_lap"),
    )


def baseline_laps(plan: DataFrame, *, seed: int = 42) -> DataFrame:
    """Healthy laps 1..n_laps per vehicle with the 24 statistics and sample count.

    N(m, s) draws per (vehicle, lap, column); both brake pressures share one
    base draw, and maxima follow their means.
    """
    laps = plan.select("vehicle_id", F.explode(F.sequence(F.lit(1), F.col("n_laps"))).alias("lap"))
    key = (F.col("vehicle_id"), F.col("lap"))

    def normal(mean: float, sd: float, name: str) -> Column:
        return hash_normal(seed, mean, sd, *key, salt=name)

    # Draws that other columns depend on come first, as columns of their own.
    drawn = laps.select(
        "vehicle_id", "lap",
        normal(120.0, 5.0, "speed_mean").alias("speed_mean"),
        (normal(50.0, 5.0, "brake_base") + normal(0.0, 5.0, "pbrake_f_mean")).alias("pbrake_f_mean"),
        (F.lit(0.8) * normal(50.0, 5.0, "brake_base") + normal(0.0, 5.0, "pbrake_r_mean")).alias("pbrake_r_mean"),
        normal(6000.0, 200.0, "nmot_mean").alias("nmot_mean"),
        F.least(F.lit(6.0), F.greatest(F.lit(1.0), normal(4.0, 0.5, "gear_mean"))).alias("gear_mean"),
    )
    c = F.col
    columns = [
        ("speed_mean", c("speed_mean")),
        ("speed_max", F.lit(1.2) * c("speed_mean")),
        ("Steering_Angle_mean", normal(0.0, 2.0, "Steering_Angle_mean")),
        ("Steering_Angle_std", normal(5.0, 1.0, "Steering_Angle_std")),
        ("ath_mean", normal(95.0, 2.0, "ath_mean")),
        ("ath_max", normal(100.0, 2.0, "ath_max")),
        ("ath_std", normal(2.0, 0.5, "ath_std")),
        ("pbrake_f_mean", c("pbrake_f_mean")),
        ("pbrake_f_max", F.lit(1.3) * c("pbrake_f_mean")),
        ("pbrake_r_mean", c("pbrake_r_mean")),
        ("pbrake_r_max", F.lit(1.3) * c("pbrake_r_mean")),
        ("nmot_mean", c("nmot_mean")),
        ("nmot_max", F.lit(1.1) * c("nmot_mean")),
        ("nmot_std", normal(200.0, 50.0, "nmot_std")),
        ("accx_can_mean", normal(0.0, 0.2, "accx_can_mean")),
        ("accx_can_max", normal(2.0, 0.3, "accx_can_max")),
        ("accx_can_min", normal(-2.0, 0.3, "accx_can_min")),
        ("accx_can_std", normal(0.5, 0.1, "accx_can_std")),
        ("accy_can_mean", normal(0.0, 0.2, "accy_can_mean")),
        ("accy_can_max", normal(1.5, 0.3, "accy_can_max")),
        ("accy_can_min", normal(-1.5, 0.3, "accy_can_min")),
        ("accy_can_std", normal(0.5, 0.1, "accy_can_std")),
        ("gear_mean", c("gear_mean")),
        ("gear_max", F.least(F.lit(6.0), c("gear_mean") + F.lit(1.0))),
    ]
    return drawn.select(
        "vehicle_id", "lap", *[e.cast("double").alias(n) for n, e in columns],
        hash_int(seed, 90, 109, *key, salt="samples_per_lap").cast("long").alias("samples_per_lap"),
    )


def label_failure_horizon(laps: DataFrame, failures: DataFrame, *, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Label laps from ``horizon`` laps before a failure onward.

    A failing lap gets the component, the failure lap, ``progress`` rising
    from 0 to 1 over the horizon, status ``DNF``, flag 1 and
    ``failed_component``. Other laps get nulls, progress 0, ``FINISHED``, 0
    and ``none``. ``failures`` has one row per failing vehicle and is small,
    so adaptive execution broadcasts it.
    """
    f = failures.select("vehicle_id", F.col("failure_component").alias("__comp"),
                        F.col("failure_lap").cast("int").alias("__flap"))
    base = laps.drop(*[c for c in (*LABEL_COLUMNS, "progress") if c in laps.columns])
    joined = base.join(f, "vehicle_id", "left")
    failing = F.col("__flap").isNotNull() & (F.col("lap") >= F.col("__flap") - F.lit(horizon))
    progress = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("lap") - F.col("__flap") + F.lit(horizon))
                                               .cast("double") / F.lit(float(horizon))))
    return joined.select(
        *base.columns,
        F.when(failing, F.col("__comp")).alias("failure_component"),
        F.when(failing, F.col("__flap")).alias("failure_lap"),
        F.when(failing, progress).otherwise(F.lit(0.0)).alias("progress"),
        F.when(failing, F.lit("DNF")).otherwise(F.lit("FINISHED")).alias("STATUS"),
        F.when(failing, F.lit(1)).otherwise(F.lit(0)).alias("dnf_flag"),
        F.when(failing, F.col("__comp")).otherwise(F.lit("none")).alias("failed_component"),
    )


def _shift(c: str, expr: Column, comp: str, lo: float | None = None, hi: float | None = None) -> tuple[str, Column]:
    """Apply ``expr`` to ``c`` on laps failing in ``comp`` with progress > 0; nulls stay null."""
    v = expr
    if lo is not None:
        v = F.greatest(F.lit(lo), v)
    if hi is not None:
        v = F.least(F.lit(hi), v)
    active = (F.col("__component") == F.lit(comp)) & (F.col("__p") > 0) & F.col(c).isNotNull()
    return c, F.when(active, v).otherwise(F.col(c))


def inject_degradation(laps: DataFrame, *, progress_col: str = "progress",
                       component_col: str = "failure_component") -> DataFrame:
    """Shift a failing component's features in proportion to progress p.

    engine: speed x (1 - 0.4p) floored at 20, RPM x (1 - 0.5p) floored at
    1000; gearbox: speed x (1 - 0.3p), gear - 2p within [1, 6], longitudinal
    deviation + 1.5p; brakes: both pressures x (1 - 0.6p) floored at 10;
    tires: speed x (1 - 0.2p), steering deviation + 15p. p = 0 changes nothing.
    """
    p = F.col("__p")
    df = laps.withColumn("__p", F.coalesce(F.col(progress_col).cast("double"), F.lit(0.0))).withColumn(
        "__component", F.col(component_col))

    def col(name: str) -> Column:
        return F.col(name)

    # Each feature has one rule per component; speed differs by component.
    speed = F.col("speed_mean")
    speed_rules = F.when(F.col("__component") == "engine", F.greatest(F.lit(20.0), speed * (F.lit(1.0) - F.lit(0.4) * p))) \
        .when(F.col("__component") == "gearbox", speed * (F.lit(1.0) - F.lit(0.3) * p)) \
        .when(F.col("__component") == "tires", speed * (F.lit(1.0) - F.lit(0.2) * p))
    changes = dict([
        _shift("nmot_mean", col("nmot_mean") * (F.lit(1.0) - F.lit(0.5) * p), "engine", lo=1000.0),
        _shift("gear_mean", col("gear_mean") - F.lit(2.0) * p, "gearbox", lo=1.0, hi=6.0),
        _shift("accx_can_std", col("accx_can_std") + F.lit(1.5) * p, "gearbox"),
        _shift("pbrake_f_mean", col("pbrake_f_mean") * (F.lit(1.0) - F.lit(0.6) * p), "brakes", lo=10.0),
        _shift("pbrake_r_mean", col("pbrake_r_mean") * (F.lit(1.0) - F.lit(0.6) * p), "brakes", lo=10.0),
        _shift("Steering_Angle_std", col("Steering_Angle_std") + F.lit(15.0) * p, "tires"),
    ])
    changes["speed_mean"] = F.when((p > 0) & speed.isNotNull() & speed_rules.isNotNull(), speed_rules).otherwise(speed)
    return df.withColumns(changes).drop("__p", "__component")


def build_training_set(vehicles: DataFrame, *, seed: int = 42, min_laps: int = 10, max_laps: int = 50,
                       failure_rate: float = 0.3, columns: Sequence[str] | None = None) -> DataFrame:
    """Plan failures, draw healthy laps, label the horizon and inject drift."""
    plan = sample_failure_plan(vehicles, min_laps=min_laps, max_laps=max_laps, failure_rate=failure_rate, seed=seed)
    healthy = baseline_laps(plan, seed=seed)
    failures = plan.where(F.col("failure_lap").isNotNull()).select("vehicle_id", "failure_component", "failure_lap")
    labelled = label_failure_horizon(healthy, failures)
    out = inject_degradation(labelled).drop("progress")
    return out.select(*columns) if columns else out


# Per-sample generation: lap-level N(mean, sd) draw, then per-sample jitter sd.
SAMPLE_SIGNALS = (
    ("speed", 120.0, 5.0, 2.0),
    ("Steering_Angle", 0.0, 5.0, 2.0),
    ("ath", 99.0, 1.0, 0.5),
    ("pbrake_f", 50.0, 5.0, 3.0),
    ("nmot", 6000.0, 200.0, 100.0),
    ("accx_can", 0.0, 0.2, 0.1),
    ("accy_can", 0.0, 0.2, 0.1),
    ("gear", 4.0, 0.5, 0.2),
)


def expand_laps_to_samples(laps: DataFrame, *, samples_per_lap: int = 100, seed: int = 42,
                           base_time: str = "2025-06-06 00:00:00", session: tuple[str, str] = ("EVT-GEN", "R1"),
                           progress_col: str = "progress", component_col: str = "failure_component") -> DataFrame:
    """Raw long readings for planned laps: ``samples_per_lap`` samples per lap at
    ``base + 120 lap + 1.2 i`` seconds, each signal a lap-level draw plus
    per-sample jitter, one row per signal. Failure progress shifts speed (all
    components but brakes), RPM (engine), brake pressure (brakes), and the
    gear and longitudinal acceleration of a failing gearbox.

    ``laps`` holds ``vehicle_id``, ``lap`` and optionally failure progress and
    component. The rows follow the raw feed's 13-column layout.
    """
    p = F.coalesce(F.col(progress_col), F.lit(0.0)) if progress_col in laps.columns else F.lit(0.0)
    comp = F.col(component_col) if component_col in laps.columns else F.lit(None).cast("string")
    per_lap = laps.select("vehicle_id", F.col("lap").cast("int").alias("lap"), p.alias("__p"), comp.alias("__c"))
    lap_key = (F.col("vehicle_id"), F.col("lap"))
    lap_level = {name: hash_normal(seed, mean, sd, *lap_key, salt=f"lap:{name}") for name, mean, sd, _ in SAMPLE_SIGNALS}
    per_lap = per_lap.select("*", *[c.alias(f"__lap_{n}") for n, c in lap_level.items()])
    # A lap becomes 900 rows, so the laps are dealt over all cores, however little room they take themselves.
    per_lap = per_lap.repartition(4 * max(1, laps.sparkSession.sparkContext.defaultParallelism))
    samples = per_lap.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples_per_lap - 1))).alias("__i"))
    key = (F.col("vehicle_id"), F.col("lap"), F.col("__i"))
    pp = F.col("__p")
    c = F.col("__c")

    def noise(name: str, sd: float) -> Column:
        return hash_normal(seed, 0.0, sd, *key, salt=f"sample:{name}")

    def drift(**by_component: float) -> Column:
        """1 plus the given change at full failure progress of each component."""
        out = F.lit(1.0)
        for name, change in by_component.items():
            out = F.when(c == name, F.lit(1.0) + F.lit(change) * pp).otherwise(out)
        return out

    # Failures move the lap's own level; noise, floors and clamps come after.
    speed = F.col("__lap_speed") * drift(engine=-0.4, gearbox=-0.3, tires=-0.2) + noise("speed", 2.0)
    speed = F.when(c == "engine", F.greatest(F.lit(20.0), speed)).otherwise(speed)
    rpm = F.col("__lap_nmot") * drift(engine=-0.5) + noise("nmot", 100.0)
    rpm = F.when(c == "engine", F.greatest(F.lit(1000.0), rpm)).otherwise(rpm)
    lap_gear = F.col("__lap_gear") - F.when(c == "gearbox", F.lit(2.0) * pp).otherwise(F.lit(0.0))
    gear = F.least(F.lit(6.0), F.greatest(F.lit(1.0), lap_gear + noise("gear", 0.2)))
    accx = F.col("__lap_accx_can") * drift(gearbox=2.0) + noise("accx_can", 0.1)
    brake_f = F.col("__lap_pbrake_f") * drift(brakes=-0.6) + noise("pbrake_f", 3.0)
    brake_f = F.when(c == "brakes", F.greatest(F.lit(10.0), brake_f)).otherwise(brake_f)
    values = {
        "speed": speed, "Steering_Angle": F.col("__lap_Steering_Angle") + noise("Steering_Angle", 2.0),
        "ath": F.col("__lap_ath") + noise("ath", 0.5),
        "pbrake_f": brake_f,
        "pbrake_r": F.lit(0.8) * brake_f, "nmot": rpm, "accx_can": accx, "accy_can": F.col("__lap_accy_can") + noise("accy_can", 0.1),
        "gear": gear,
    }
    # Zone-less wall-clock UTC times, so the text and the instant below do not
    # depend on the session's time zone.
    at = F.timestamp_add("MICROSECOND", (F.lit(120_000_000) * F.col("lap").cast("long")
                                         + F.lit(1_200_000) * F.col("__i").cast("long")),
                         F.to_timestamp_ntz(F.lit(base_time)))
    # Once for each sample, as the signals share it.
    text = F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    wide = samples.select("vehicle_id", "lap", text.alias("__text"), text.try_cast("timestamp").alias("__t"),
                          *[v.alias(n) for n, v in values.items()])
    long = wide.unpivot(["vehicle_id", "lap", "__text", "__t"], list(values), "telemetry_name", "telemetry_value")
    number = F.when(F.col("vehicle_id").contains("-"), F.substring_index("vehicle_id", "-", -1)).otherwise(F.lit("5"))
    return long.select(
        F.lit("").alias("expire_at"),
        F.col("lap"),
        F.lit(session[0]).alias("meta_event"),
        F.lit(session[1]).alias("meta_session"),
        F.lit("generated").alias("meta_source"),
        F.col("__text").alias("meta_time"),
        F.col("vehicle_id").alias("original_vehicle_id"),
        F.lit(0).alias("outing"),
        "telemetry_name",
        F.col("telemetry_value").cast("double").alias("telemetry_value"),
        F.col("__t").alias("timestamp"),
        "vehicle_id",
        number.alias("vehicle_number"),
    )
