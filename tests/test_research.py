"""Research jobs against plain calculations."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slatewise.operators import crosswalk, regression, research
from slatewise.operators.report import SOURCES
from slatewise.plans import research as jobs

DAY = datetime.date(2031, 1, 10)
LOG = "season string, name string, player_id long, game_id long, game_date date, dkp double, minutes double, matchup string"


def day(n):
    return DAY + datetime.timedelta(days=n)


def test_weights_equal_a_direct_fit_and_ignore_later_rows(spark):
    rng = np.random.default_rng(2)
    table = pd.DataFrame(rng.uniform(0, 50, (120, 5)), columns=SOURCES)
    table["actual"] = table @ [0.5, 0.2, 0.1, 0.3, -0.1] + rng.normal(0, 3, 120)
    table["game_date"] = [day(i // 20) for i in range(120)]
    fit = lambda t: {r.game_date: r for r in regression.expanding_weights(spark.createDataFrame(t), "game_date", SOURCES, "actual").collect()}
    got, later = fit(table), table.copy()
    later.loc[later.game_date >= day(3), "actual"] = 999.0
    assert sorted(got) == [day(n) for n in range(1, 6)]
    for date, row in got.items():
        past, own = table[table.game_date < date], table[table.game_date == date]
        x = np.vstack([past[list(SOURCES)], np.eye(5)])
        want = np.linalg.lstsq(x, np.append(past.actual, np.zeros(5)), rcond=None)[0]
        error = own.actual - own[list(SOURCES)] @ want
        assert row.weights == pytest.approx(want) and row.rmse == pytest.approx(np.sqrt((error**2).mean()))
        assert (row.n_train, row.n) == (len(past), 20)
    assert all(fit(later)[day(n)].weights == pytest.approx(got[day(n)].weights) for n in (1, 2, 3))


def test_learned_projections_beat_season_means(spark, sf01):
    got = jobs.learned_projection(spark, sf01).toPandas()
    assert np.isfinite(got.proj).all() and not got.duplicated(["player_id", "game_id"]).any()
    log = jobs._games(spark, sf01).where("dkp is not null").select("season", "player_id", "game_id", "game_date", "dkp").toPandas()
    earlier = log.merge(log, on=["season", "player_id"], suffixes=("", "_old"))
    means = earlier[earlier.game_date_old < earlier.game_date].groupby(["player_id", "game_id"]).dkp_old.mean()
    both = got.set_index(["player_id", "game_id"]).join(means, how="inner")
    error = lambda c: np.sqrt(((both[c] - both.dkp) ** 2).mean())
    assert len(both) > 1000 and error("proj") <= 1.05 * error("dkp_old")


def test_later_games_change_no_projection(spark):
    rng = np.random.default_rng(5)
    rows = [("s", f"p{p}", p, 10 * d + p % 2, day(2 * d), float(rng.integers(0, 60)), 30.0, "AAAA vs. BBBB" if p % 2 else "BBBB @ AAAA")
            for p in range(8) for d in range(40)]
    cut = day(50)
    changed = [(*r[:5], r[5] + 100, *r[6:]) if r[4] >= cut else r for r in rows]
    found = [{(r.player_id, r.game_id): r.proj for r in regression.learned_projection(spark.createDataFrame(t, LOG)).where(
        F.col("game_date") <= cut).collect()} for t in (rows, changed)]
    assert found[0] and found[0] == pytest.approx(found[1])


def test_records_end_before_the_game_day(spark):
    log = [("a", "Ada", 1, 1, day(-9), 10.0, 20.0, ""), ("b", "Ada", 1, 2, day(-4), 30.0, 30.0, ""), ("b", "Ada", 2, 3, day(-2), 40.0, None, ""),
           ("b", "Ada", 1, 4, day(0), 99.0, 40.0, ""), ("b", "Bo", 3, 4, day(0), 5.0, 5.0, ""), ("b", "Cy", 4, 5, day(-1), None, 8.0, "")]
    asked = [(day(0), 7, 1, "Ada", 5000), (day(0), 7, 1, "Ada", 5000), (day(1), 8, 2, "Ada", 0), (day(-5), 6, 3, "Ada", 1000),
             (day(0), 7, 4, "Bo", 3000), (day(0), 7, 5, "Cy", 3000)]
    players = spark.createDataFrame(asked, "game_date date, slate_id long, dk_id long, name string, salary int")
    got = research.slate_research_sheet(players, spark.createDataFrame(log, LOG)).collect()
    sd = np.std([30, 40], ddof=1)
    assert sorted([(r.dk_id, r.games, r.dkp_mean, r.dkp_sd and round(r.dkp_sd, 6), r.minutes_mean, r.last_game, r.value) for r in got], key=str) == [
        (1, 2, 35.0, round(sd, 6), 30.0, day(-2), 7.0), (1, 2, 35.0, round(sd, 6), 30.0, day(-2), 7.0),
        (2, 3, pytest.approx(169 / 3), pytest.approx(np.std([30, 40, 99], ddof=1)), 35.0, day(0), None), (3, 1, 10.0, None, 20.0, day(-9), 10.0),
        (4, 0, None, None, None, None, None), (5, 1, None, None, 8.0, day(-1), None)]


def test_teammates_of_each_team_and_constant_scores(spark):
    points = {1: (10, 20, 35, 5), 2: (12, 18, 30, 9), 3: (7, 7, 7, 7)}
    log = [("s", f"n{p}", p, g, day(g), float(points[p][g]), 1.0, ("AAAA vs. CCCC", "BBBB @ CCCC")[p == 2 and g == 3]) for p in points for g in range(4)]
    log += [("s", "n4", 4, 3, day(3), 8.0, 1.0, "BBBB @ CCCC"), ("s", "n5", 5, 3, day(3), 8.0, 1.0, "BBBB"), ("s", "n6", 6, 3, day(3), None, 1.0, "BBBB @ CCCC")]
    got = {(r.team, r.player_a, r.player_b): (r.games, r["corr"]) for r in research.teammate_correlation(spark.createDataFrame(log, LOG)).collect()}
    assert got == {("AAAA", 1, 2): (3, pytest.approx(np.corrcoef(points[1][:3], points[2][:3])[0, 1])), ("AAAA", 1, 3): (4, None),
                   ("AAAA", 2, 3): (3, None), ("BBBB", 2, 4): (1, None)}


def test_names_match_by_accent_suffix_and_not_when_shared(spark):
    roster = spark.createDataFrame([(1, "José  Núñez"), (1, "José Núñez"), (2, "Al Stone Jr."), (3, "Al Stone III"), (4, "O'Neil Kay"), (5, "II")],
                                   "player_id long, name string")
    names = [" José Núñez ", "Jose Nunez", "Al Stone", "al stone jr", "ONeil Kay", "Nobody", "...", "II", None]
    spelled = spark.createDataFrame([("f", n) for n in names] * 2, "feed string, name string")
    got = {r.name: (r.level, r.n_players, r.player_id) for r in crosswalk.player_crosswalk(spelled, roster).collect()}
    assert got == {" José Núñez ": (1, 1, 1), "Jose Nunez": (2, 1, 1), "Al Stone": (3, 2, None), "al stone jr": (2, 1, 2), "ONeil Kay": (2, 1, 4),
                   "Nobody": (None, 0, None), "...": (None, 0, None), "II": (1, 1, 5)}
