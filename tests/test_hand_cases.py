"""Hand-computed cases on small rows the tests build, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slatewise.functions import (
    double_count, line_points, file_stem, flip_name, parse_game_date, parse_iso_timestamp,
    strip_player_id, to_local_time,
)
from slatewise.operators import accuracy as acc
from slatewise.operators import gamelog as gl
from slatewise.operators import results as rs

D = dt.date

LOG_SCHEMA = ("season STRING, player_id BIGINT, name STRING, game_id BIGINT, game_date DATE, "
              "minutes DOUBLE, pts INT, fg3m INT, reb INT, ast INT, stl INT, blk INT, tov INT")
GAMES = [
    ("2019", 1, "Ada Stone", 1, D(2019, 1, 1), 30.0, 9, 1, 9, 9, 0, 0, 2),
    ("2019", 1, "Ada Stone", 2, D(2019, 1, 3), 25.0, 10, 2, 10, 3, 1, 0, 1),
    ("2019", 1, "Ada Stone", 3, D(2019, 1, 6), 40.0, 30, 4, 12, 10, 2, 1, 4),
    ("2019", 1, "Ada Stone", 4, D(2019, 1, 7), 0.0, 0, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture()
def log(spark):
    df = spark.createDataFrame(GAMES, LOG_SCHEMA)
    return gl.score_lines(df)


def test_scoring(log):
    got = [(r["double_count"], r["dkp"]) for r in log.orderBy("game_id").collect()]
    assert got == [(0, 33.25), (2, 31.0), (3, 70.5), (0, 0.0)]


def test_null_stat_gives_null_score(spark):
    df = spark.createDataFrame([(10, None, 10, 1, 0, 0, 0)],
                               "pts INT, fg3m INT, reb INT, ast INT, stl INT, blk INT, tov INT")
    row = df.select(double_count().alias("dc"), line_points().alias("dkp")).first()
    assert row["dc"] == 2 and row["dkp"] is None


def test_profile(log):
    r = gl.player_profile(log).first()
    assert r["games"] == 4 and r["dkp_mean"] == 33.6875
    assert r["dkp_cv"] == pytest.approx(0.856479, abs=1e-6)
    assert r["dkpm_mean"] == pytest.approx(1.370278, abs=1e-6)
    assert r["dkpm_cv"] == pytest.approx(0.252500, abs=1e-6)


def test_accuracy_metrics(spark):
    matched = spark.createDataFrame(
        [("m", D(2019, 1, 1), n, p, a, s) for n, p, a, s in
         [("a", 12.0, 10.0, 4000), ("b", 18.0, 20.0, 6000), ("c", 33.0, 30.0, 10000)]],
        "model STRING, game_date DATE, name STRING, proj DOUBLE, dkp DOUBLE, salary INT")
    results = spark.createDataFrame([(D(2019, 1, 1), x) for x in "abcd"], "game_date DATE, name STRING")
    r = acc.daily_accuracy(matched, results).first()
    assert r["n"] == 3
    assert r["rmse"] == pytest.approx(2.380476, abs=1e-6)
    assert r["nrmse"] == pytest.approx(0.119024, abs=1e-6)
    assert r["mae"] == pytest.approx(2.333333, abs=1e-6)
    assert r["nmae"] == pytest.approx(0.116667, abs=1e-6)
    assert r["total_ratio"] == pytest.approx(1.05)
    assert r["coverage"] == 0.75
    assert r["r2"] == pytest.approx(0.915)
    assert r["rmse"] >= r["mae"]


def test_classic_projections_keep_equal_values_of_different_players(spark):
    players = spark.createDataFrame(
        [(D(2019, 1, 1), "CLASSIC", "Ada", 10.0, 5000), (D(2019, 1, 1), "CLASSIC", "Bo", 10.0, 5000),
         (D(2019, 1, 1), "CLASSIC", "Bo", 10.0, 5000)],
        "game_date DATE, slate_type STRING, name STRING, projected_fpts DOUBLE, salary INT")
    assert rs.classic_projections(players).count() == 2


def test_daily_results_duplicate_salaries(spark):
    first = spark.createDataFrame(
        [(D(2019, 1, 1), "Ada", 1.0), (D(2019, 1, 1), "Bo", 2.0), (D(2019, 1, 2), "Cy", 3.0)],
        "game_date DATE, name STRING, dkp DOUBLE").select(
        "game_date", "name", "dkp", *[F.lit(None).cast("int").alias(c) for c in
                                      ("minutes", "pts", "ast", "reb", "stl", "blk", "tov")])
    sal = spark.createDataFrame([(D(2019, 1, 1), "Ada", 5000), (D(2019, 1, 1), "Ada", 5100)],
                                "game_date DATE, name STRING, salary INT")
    rows = sorted((r["name"], r["salary"]) for r in rs.daily_results(first, sal).collect())
    assert rows == [("Ada", 5000), ("Ada", 5100), ("Bo", None)]


def test_text_and_time_functions(spark):
    df = spark.createDataFrame([("Stone, Ada", "Ada Stone (101)", "/x/A.J. Stone.csv", "apr 09, 2031",
                                 "2019-11-01T23:00:00.0000000Z", dt.datetime(2019, 11, 9, 0, 0))],
                               "n STRING, slot STRING, f STRING, d STRING, iso STRING, ts TIMESTAMP")
    r = df.select(flip_name("n").alias("a"), strip_player_id("slot").alias("b"), file_stem("f").alias("c"),
                  parse_game_date("d").alias("d"), parse_iso_timestamp("iso").alias("e"),
                  to_local_time("ts").alias("f")).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == ("Ada Stone", "Ada Stone", "A.J. Stone", D(2031, 4, 9))
    assert r["e"] == dt.datetime(2019, 11, 1, 16, 0) and r["f"] == dt.datetime(2019, 11, 8, 16, 0)
    one = spark.createDataFrame([("Single",), ("A, B, C",)], "x STRING")
    got = [r[0] for r in one.select(strip_player_id("x")).collect()]
    assert got == ["", "A, B,"]
    assert [r[0] for r in one.select(flip_name("x")).collect()] == ["Single", "B A"]
