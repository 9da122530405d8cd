"""Wear-scoring jobs over the stored per-lap table (``labelled_laps``).

Default settings: smoothing 0.6 and wear rate 0.002; replays cut at lap 20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import wear
from pitlane.plans.common import read, table_path
from pitlane.session import scratch_path
from pitlane.sources.tables import read_table, write_table
from pitlane.specs import WearSettings, scoring_features

REPLAY_MAX_LAP = 20


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide min and max of the seven features that wear scoring normalises."""
    return wear.feature_bounds(read(spark, data_dir, "labelled_laps"), scoring_features())


def component_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instantaneous stress of each component on every lap, with fleet bounds."""
    return wear.component_stress(read(spark, data_dir, "labelled_laps")).select(
        "vehicle_id", "lap", "component", "instant_score")


def wear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative wear per vehicle, lap and component with fleet-wide bounds."""
    return wear.wear_scores(read(spark, data_dir, "labelled_laps"), scope="fleet")


def wear_scores_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wear scores with each vehicle normalised by its own bounds."""
    return wear.wear_scores(read(spark, data_dir, "labelled_laps"), scope="vehicle")


def wear_scores_vehicle_replay(spark: SparkSession, data_dir: str, max_lap: int = REPLAY_MAX_LAP) -> DataFrame:
    """Each vehicle's wear as seen at a lap cut-off, with its own bounds up to the cut-off."""
    return wear.wear_scores(read(spark, data_dir, "labelled_laps"), scope="vehicle", max_lap=max_lap)


def wear_scores_fleet_replay(spark: SparkSession, data_dir: str, max_lap: int = REPLAY_MAX_LAP) -> DataFrame:
    """The fleet's wear at a lap cut-off, with fleet bounds up to the cut-off."""
    return wear.wear_scores(read(spark, data_dir, "labelled_laps"), scope="fleet", max_lap=max_lap)


def wear_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every lap, the scores a live viewer saw when that lap arrived."""
    return wear.wear_replay_history(read(spark, data_dir, "labelled_laps"))


def _ordered_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return wear.wear_scores(read(spark, data_dir, "labelled_laps"), scope="fleet", ordered_output=True)


def latest_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current wear of each component of each vehicle: the score at its highest lap."""
    return wear.latest_wear(_ordered_scores(spark, data_dir))


def most_worn_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which component of each vehicle is most worn on its latest lap."""
    return wear.most_worn_component(wear.latest_wear(_ordered_scores(spark, data_dir)))


def wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up, down or stable over the last three scored rows per vehicle and component."""
    return wear.wear_trend(_ordered_scores(spark, data_dir))


def component_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap-ordered (lap, wear_score) series per vehicle and component."""
    return wear.component_series(_ordered_scores(spark, data_dir))


def relative_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap number counted from each vehicle's first lap, gaps included."""
    return wear.relative_lap(read(spark, data_dir, "labelled_laps").select("vehicle_id", "lap"))


# Reference SQL (DuckDB dialect) stating what each wear view returns: bounds,
# stress and the recurrence as a recursive query over row positions.
def _wear_sql(bound_rows: str, bound_scope: str, filter_sql: str = "TRUE") -> str:
    features = scoring_features()
    lo_hi = ",\n  ".join(
        f"coalesce(min(CASE WHEN NOT isnan({f}) THEN {f} END), 0.0) AS {f}__lo, "
        f"coalesce(max(CASE WHEN NOT isnan({f}) THEN {f} END), 0.0) AS {f}__hi"
        for f in features)

    def norm(f):
        return (f"(CASE WHEN {f} IS NULL OR isnan({f}) OR {f}__hi <= {f}__lo THEN 0.0 "
                f"ELSE greatest(0.0, least(1.0, ({f} - {f}__lo) / ({f}__hi - {f}__lo))) END)")

    from pitlane.specs import COMPONENTS
    stress = []
    for name, weights in COMPONENTS.items():
        total = 0.0
        terms = []
        for f, w in weights.items():
            terms.append(f"CAST({w!r} AS DOUBLE) * {norm(f)}")
            total += w
        stress.append(f"SELECT vehicle_id, lap, '{name}' AS component, "
                      f"({' + '.join(terms)}) / CAST({total!r} AS DOUBLE) AS x, ord FROM normed")
    group = "GROUP BY vehicle_id" if bound_scope == "vehicle" else ""
    join = "USING (vehicle_id)" if bound_scope == "vehicle" else "ON TRUE"
    return f"""
WITH RECURSIVE kept AS (SELECT * FROM labelled_laps WHERE {filter_sql}),
b AS (SELECT {'vehicle_id, ' if bound_scope == 'vehicle' else ''}{lo_hi} FROM {bound_rows} {group}),
normed AS (SELECT k.*, b.*, row_number() OVER () AS ord FROM kept k JOIN b {join}),
st AS ({' UNION ALL '.join(stress)}),
o AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id, component ORDER BY lap, ord) AS rn,
             lap - min(lap) OVER (PARTITION BY vehicle_id) + 1 AS rel FROM st),
rec AS (
  SELECT vehicle_id, component, rn, lap, x,
         least(1.0, CAST(0.6 AS DOUBLE) * x + CAST(0.4 AS DOUBLE) * x
                    + least(0.5, CAST(0.002 AS DOUBLE) * rel) * (1.0 + x * 0.5)) AS k
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.vehicle_id, o.component, o.rn, o.lap, o.x,
         least(1.0, CAST(0.6 AS DOUBLE) * r.k + CAST(0.4 AS DOUBLE) * o.x
                    + least(0.5, CAST(0.002 AS DOUBLE) * o.rel) * (1.0 + o.x * 0.5))
  FROM rec r JOIN o ON o.vehicle_id = r.vehicle_id AND o.component = r.component AND o.rn = r.rn + 1)
"""


WEAR_SCORES_SQL = _wear_sql("kept", "fleet") + \
    "SELECT vehicle_id, lap, component, x AS instant_score, k AS wear_score FROM rec"
SCORE_WEAR_TABLE_SQL = WEAR_SCORES_SQL
WEAR_SCORES_BY_VEHICLE_SQL = _wear_sql("kept", "vehicle") + \
    "SELECT vehicle_id, lap, component, x AS instant_score, k AS wear_score FROM rec"
WEAR_SCORES_VEHICLE_REPLAY_SQL = _wear_sql("kept", "vehicle", "lap <= 20") + \
    "SELECT vehicle_id, lap, component, x AS instant_score, k AS wear_score FROM rec"
WEAR_SCORES_FLEET_REPLAY_SQL = _wear_sql("kept", "fleet", "lap <= 20") + \
    "SELECT vehicle_id, lap, component, x AS instant_score, k AS wear_score FROM rec"
COMPONENT_STRESS_SQL = _wear_sql("kept", "fleet") + \
    "SELECT vehicle_id, lap, component, x AS instant_score FROM st"
LATEST_WEAR_SQL = _wear_sql("kept", "fleet") + """
SELECT vehicle_id, component, lap, k AS wear_score FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, component ORDER BY rn DESC) AS last FROM rec) WHERE last = 1
"""
MOST_WORN_COMPONENT_SQL = _wear_sql("kept", "fleet") + """
, latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, component ORDER BY rn DESC) AS last FROM rec) WHERE last = 1)
SELECT vehicle_id, lap, component, k AS wear_score FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY k DESC,
    CASE component WHEN 'engine' THEN 1 WHEN 'gearbox' THEN 2 WHEN 'brakes' THEN 3 ELSE 4 END) AS best
  FROM latest) WHERE best = 1
"""
WEAR_TREND_SQL = _wear_sql("kept", "fleet") + """
, tail AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, component ORDER BY rn DESC) AS back FROM rec) WHERE back <= 3),
d AS (SELECT vehicle_id, component, count(*) AS n,
             max_by(k, -back) - max_by(k, back) AS delta FROM tail GROUP BY vehicle_id, component)
SELECT vehicle_id, component, CASE WHEN n >= 2 THEN delta END AS delta,
       CASE WHEN n < 2 THEN NULL WHEN delta > 0.01 THEN 'up' WHEN delta < -0.01 THEN 'down' ELSE 'stable' END AS trend
FROM d
"""
COMPONENT_SERIES_SQL = _wear_sql("kept", "fleet") + """
SELECT vehicle_id, component, list({'lap': lap, 'wear_score': k} ORDER BY rn) AS series
FROM rec GROUP BY vehicle_id, component
"""
FEATURE_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, coalesce(min(CASE WHEN NOT isnan({f}) THEN {f} END), 0.0) AS min_value, "
    f"coalesce(max(CASE WHEN NOT isnan({f}) THEN {f} END), 0.0) AS max_value FROM labelled_laps"
    for f in scoring_features())
RELATIVE_LAP_SQL = """
SELECT vehicle_id, lap, CAST(lap - min(lap) OVER (PARTITION BY vehicle_id) + 1 AS INTEGER) AS relative_lap
FROM labelled_laps
"""


def score_wear_table(spark: SparkSession, data_dir: str, *, output: str | None = None,
                     smoothing: float = 0.6, wear_rate: float = 0.002) -> DataFrame:
    """Batch job: stored per-lap features to a stored wear-score table.

    The features are read as Parquet, or CSV when the path ends in ``.csv``;
    smoothing must lie in [0, 0.99]. The table is written to ``output``
    (Parquet, or CSV with a header for a ``.csv`` path), by default a new
    folder under the session's working folder, and read back.
    """
    return score_wear_file(spark, table_path(data_dir, "labelled_laps"),
                           output or scratch_path(spark, "wear-scores"), smoothing=smoothing, wear_rate=wear_rate)


def score_wear_file(spark: SparkSession, features_path: str, output: str, *, smoothing: float = 0.6,
                    wear_rate: float = 0.002) -> DataFrame:
    """Read stored features, score wear with fleet bounds, write and read back the scores."""
    settings = WearSettings(smoothing=smoothing, wear_rate=wear_rate).validate()
    laps = read_table(spark, features_path)
    scores = wear.wear_scores(laps, scope="fleet", settings=settings)
    write_table(scores, output)
    return read_table(spark, output) if not output.endswith(".csv") else spark.read.option("header", True).schema(
        "vehicle_id string, lap int, component string, instant_score double, wear_score double").csv(output)
