"""Joins whose sides both grow with players and dates must not gather one side in the driver."""

import datetime

from slatewise.operators import accuracy, results

DAY = datetime.date(2031, 1, 7)


def joins_by_name(df, capsys):
    """The joins on game date and name in the plan of ``df``."""
    capsys.readouterr()
    df.explain()
    return [line.split("Join")[0].strip(" :+-") for line in capsys.readouterr().out.splitlines()
            if "Join [game_date#" in line and "name#" in line.split("]")[0]]


def actual(spark):
    """Results that look small to Spark, as compressed files do: a limit gives rows made here an estimated size."""
    return spark.createDataFrame([(DAY, "Ada Stone", 5000, 31.5)], "game_date date, name string, salary int, dkp double").limit(9)


def projected(spark):
    return spark.createDataFrame([("vendor", DAY, "Ada Stone", 30.0)], "model string, game_date date, name string, proj double").limit(9)


def test_daily_results_shuffle_salaries(spark, capsys):
    games = spark.createDataFrame(
        [(DAY, "Ada Stone", 31.5, 30.0, 20, 5, 6, 1, 0, 2), (DAY, "Bo Reed", 8.0, 9.0, 8, 0, 0, 0, 0, 0)],
        "game_date date, name string, dkp double, minutes double, pts int, ast int, reb int, stl int, blk int, tov int")
    found = results.daily_results(games, actual(spark).select("game_date", "name", "salary"))
    assert joins_by_name(found, capsys) == ["SortMerge"]
    assert sorted((r.name, r.salary) for r in found.collect()) == [("Ada Stone", 5000), ("Bo Reed", None)]


def test_matched_projections_shuffle_results(spark, capsys):
    found = accuracy.match_projections(projected(spark), actual(spark))
    assert joins_by_name(found, capsys) == ["SortMerge"]
    assert [(r.proj, r.dkp) for r in found.collect()] == [(30.0, 31.5)]
