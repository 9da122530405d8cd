"""Column expressions used across jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlane.specs import ALERT_PERCENT, COMPONENT_NAMES, HIGH_RISK_PERCENT, MEDIUM_RISK_PERCENT


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN and null both mean a missing reading; keep only null."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def minmax_normalize(value: str | Column, lo: str | Column | float, hi: str | Column | float) -> Column:
    """Scale to [0, 1] between ``lo`` and ``hi`` and clamp.

    A null value or ``hi <= lo`` gives 0. The guards come first because
    ``greatest(0, least(1, NULL))`` would otherwise turn a missing value into 1.
    """
    value = col_of(value)
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    scaled = (value - lo) / (hi - lo)
    return (
        F.when(value.isNull() | lo.isNull() | hi.isNull() | (hi <= lo), F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled)))
    )


def wear_increment(relative_lap: str | Column, instant: str | Column, wear_rate: float) -> Column:
    """Wear grows with the car's age in laps, capped at 0.5, and by up to 50% under stress."""
    return F.least(F.lit(0.5), F.lit(float(wear_rate)) * col_of(relative_lap)) * (
        F.lit(1.0) + col_of(instant) * F.lit(0.5)
    )


def dnf_flag(status: str | Column = "STATUS") -> Column:
    """1 only when the status is exactly ``DNF``; anything else, null included, is 0."""
    return col_of(status).eqNullSafe(F.lit("DNF")).cast("int")


def risk_band(percent: str | Column, high: float = HIGH_RISK_PERCENT, medium: float = MEDIUM_RISK_PERCENT) -> Column:
    """``high`` above 70, ``medium`` above 40, else ``low``; null stays null."""
    p = col_of(percent)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p > F.lit(high), F.lit("high"))
        .when(p > F.lit(medium), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def riskiest_component(prob_cols: Sequence[str | Column] | None = None, names: Sequence[str] = COMPONENT_NAMES) -> Column:
    """Struct (name, value) of the highest probability; ties go to the earliest name.

    Built as the maximum of (value, -position, name) so ties resolve by
    component order without any sorting.
    """
    if prob_cols is None:
        prob_cols = [f"{n}_failure_prob" for n in names]
    candidates = F.array(*[
        F.struct(
            F.coalesce(col_of(c), F.lit(float("-inf"))).alias("value"),
            F.lit(-i).alias("neg_position"),
            F.lit(n).alias("name"),
        )
        for i, (c, n) in enumerate(zip(prob_cols, names))
    ])
    best = F.array_max(candidates)
    return F.struct(best["name"].alias("name"), F.when(best["value"] > F.lit(float("-inf")), best["value"]).alias("value"))


def is_alert(probability: str | Column, threshold: float = ALERT_PERCENT) -> Column:
    return col_of(probability) > F.lit(threshold)


def car_number(c: str | Column) -> Column:
    """Car number as text: outer white space stripped and an integral ``.0`` dropped."""
    s = F.regexp_replace(col_of(c).cast("string"), r"^\s+|\s+$", "")
    return F.regexp_replace(s, r"^(-?\d+)\.0+$", "$1")


def car_number_from_id(vehicle_id: str | Column, default: str = "5") -> Column:
    """Text after the last dash of a vehicle id, or ``default`` when there is no dash."""
    v = col_of(vehicle_id)
    return F.when(v.contains("-"), F.substring_index(v, "-", -1)).otherwise(F.when(v.isNotNull(), F.lit(default)))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional seconds; negative when the end comes first."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)).cast("double") / F.lit(1e6)


def race_status(flag: str | Column) -> Column:
    return F.when(col_of(flag) == 1, F.lit("DNF")).otherwise(F.lit("FINISHED"))


def parse_event_time(text: str | Column) -> Column:
    """Parse logger times: ISO with ``Z`` or naive, with or without a fraction.

    Naive times are UTC whatever the session's time zone: they get an explicit
    ``Z`` before conversion. Unparseable text such as ``n/a`` gives null.
    Spark's own text-to-time conversion reads all these forms without
    pattern matching.
    """
    t = F.trim(col_of(text))
    return F.when(t.endswith("Z"), t).otherwise(F.concat(t, F.lit("Z"))).try_cast("timestamp")


def hash_uniform(seed: int, *keys: str | Column, salt: str = "") -> Column:
    """A repeatable draw in [0, 1) from the seed, the row's keys and a salt.

    The draw depends only on values, never on partitioning or row order, so
    any job that uses it gives the same rows on any cluster size.
    """
    # Values are hashed by type (a timestamp as its instant), so draws do not
    # depend on the session's time zone or number formatting.
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[col_of(k) for k in keys])
    # Keep 53 bits so the quotient is exact in a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def hash_normal(seed: int, mean: float, sd: float, *keys: str | Column, salt: str = "") -> Column:
    """A normal draw N(mean, sd) by Box-Muller on two hash draws."""
    u1 = hash_uniform(seed, *keys, salt=salt + "#1")
    u2 = hash_uniform(seed, *keys, salt=salt + "#2")
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
    return F.lit(float(mean)) + F.lit(float(sd)) * z


def hash_int(seed: int, lo: Column | int, hi: Column | int, *keys: str | Column, salt: str = "") -> Column:
    """A uniform integer in [lo, hi] from hash draws."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + F.lit(1)).cast("double")
    return (lo_c + F.floor(hash_uniform(seed, *keys, salt=salt) * span)).cast("int")
