"""Small exact cases for thresholds, labels and trends."""

import pytest
from pyspark.sql import functions as F

from pitlane.functions.columns import dnf_flag, minmax_normalize, riskiest_component, risk_band
from pitlane.operators import wear


def test_normalize_guards(spark):
    df = spark.createDataFrame([(None, 0.0, 10.0), (5.0, 5.0, 5.0), (12.0, 0.0, 10.0)], "v double, lo double, hi double")
    got = [r[0] for r in df.select(minmax_normalize("v", F.col("lo"), F.col("hi"))).collect()]
    assert got == [0.0, 0.0, 1.0]


def test_dnf_flag_is_exact(spark):
    df = spark.createDataFrame([("DNF",), ("dnf",), ("Classified",), (None,)], "STATUS string")
    assert [r[0] for r in df.select(dnf_flag("STATUS")).collect()] == [1, 0, 0, 0]


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(40.0,), (41.0,), (70.0,), (71.0,), (None,)], "p double")
    assert [r[0] for r in df.select(risk_band("p")).collect()] == ["low", "medium", "medium", "high", None]


def test_riskiest_component_ties(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (5.0, 30.0, 30.0, 1.0)], "e double, g double, b double, t double")
    got = [r[0] for r in df.select(riskiest_component(["e", "g", "b", "t"])["name"]).collect()]
    assert got == ["engine", "gearbox"]


@pytest.mark.parametrize("series,trend", [
    ([0.5], None), ([0.5, 0.4], "down"), ([0.9, 0.2, 0.8, 0.205], "stable"), ([0.1, 0.2, 0.3], "up")])
def test_trend_cases(spark, series, trend):
    rows = [("A", "engine", i + 1, s, 0, i) for i, s in enumerate(series)]
    df = spark.createDataFrame(rows, "vehicle_id string, component string, lap int, wear_score double, "
                                     "__chunk long, __pos int")
    assert wear.wear_trend(df).collect()[0].trend == trend


def test_fixture_wear_in_four_scopes(spark):
    rows = [("A", 1, 100.0, 5000.0), ("A", 2, 120.0, 7000.0), ("A", 4, 140.0, 6000.0),
            ("B", 2, 140.0, 9000.0), ("B", 3, 180.0, 9000.0)]
    df = spark.createDataFrame(rows, "vehicle_id string, lap int, speed_mean double, nmot_mean double")
    for c in ["gear_mean", "accx_can_std", "pbrake_f_max", "pbrake_r_max", "Steering_Angle_std"]:
        df = df.withColumn(c, F.lit(1.0))
    expected = {
        ("fleet", None): [0.002, 0.166, 0.249, 0.8028, 0.88768],
        ("vehicle", None): [0.002, 0.3268, 0.48688, 0.002, 0.166],
        ("vehicle", 2): [0.002, 0.4072, 0.002],
        ("fleet", 2): [0.002, 0.2062, 1.0],
    }
    for (scope, max_lap), want in expected.items():
        for chunk in (1, 2, 256):
            got = [r.wear_score for r in wear.wear_scores(df, scope=scope, max_lap=max_lap, chunk_laps=chunk)
                   .where("component = 'engine'").orderBy("vehicle_id", "lap").collect()]
            assert got == pytest.approx(want, abs=1e-12), (scope, max_lap, chunk)
