"""Opponents, absent teammates and shared lineups against plain calculations."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from slatewise.operators import matchups
from slatewise.plans import research as jobs

LOG = "season string, name string, player_id long, game_id long, game_date date, dkp double, minutes double, matchup string"
ROSTER = "season string, player_id long, name string, team string, position string, listed_at string"


def day(n):
    return datetime.date(2031, 1, 10) + datetime.timedelta(days=n)


def test_effects_equal_a_direct_fit_and_ignore_a_constant(spark):
    rng = np.random.default_rng(4)
    positions = ["PG", "PG/SG", "C", None]
    rows = [(s, f"p{p}", p, g, day(g), float(rng.integers(0, 60)), 20.0, f"AAAA {('vs.', '@')[g % 2]} T{rng.integers(4)}")
            for s in ("a", "b") for p in range(12) for g in range(int(rng.integers(1, 15)))]
    odd = [("a", "p1", 1, 90, day(0), None, 20.0, "AAAA @ T1"), ("a", "p1", 1, 91, day(0), 50.0, 0.0, "AAAA @ T1"), ("a", "p1", 1, 92, day(0), 50.0, 9.0, "AAAA")]
    roster = spark.createDataFrame([(s, p, f"p{p}", "AAAA", positions[p % 4], "1") for s in ("a", "b") for p in range(12)], ROSTER)
    fit = lambda more, penalty=2.0: {(r.season, r.opponent, r.position): r for r in matchups.opponent_difficulty(
        spark.createDataFrame([(*r[:5], r[5] + more, *r[6:]) for r in rows] + odd, LOG), roster, penalty).collect()}
    got, moved = fit(0), fit(100)
    for season in ("a", "b"):
        own = [(r[2], (season, r[7].split()[-1], positions[r[2] % 4] and positions[r[2] % 4].split("/")[0]), r[5]) for r in rows if r[0] == season]
        keys = sorted({k for _, k, _ in own}, key=str)
        x = np.zeros((len(own), 13 + len(keys)))
        for i, (p, k, _) in enumerate(own):
            x[i, [0, 1 + p, 13 + keys.index(k)]] = 1
        y = np.array([v for *_, v in own])
        extra = np.sqrt(2.0) * np.eye(x.shape[1])[1:]
        want = np.linalg.lstsq(np.vstack([x, extra]), np.concatenate([y, np.zeros(len(extra))]), rcond=None)[0][13:]
        assert {k for k in got if k[0] == season} == set(keys)
        for k, effect in zip(keys, want):
            points = [v for _, other, v in own if other == k]
            assert (got[k].games, got[k].allowed) == (len(points), pytest.approx(np.mean(points)))
            assert got[k].effect == pytest.approx(effect, abs=1e-6) and moved[k].effect == pytest.approx(effect, abs=1e-6)


def plain_boosts(log):
    """Absences of every player in every game, one by one."""
    played = [r for r in log if r[6] != 0 and " " in r[7]]
    team = lambda r: r[7].split()[0]
    games = {(r[0], team(r), r[3], r[4]) for r in played}
    rows = {(r[0], r[2], r[3]) for r in played}
    found = defaultdict(lambda: ([], []))
    for season, side, game, date in games:
        here = [r for r in played if (r[0], team(r), r[3]) == (season, side, game)]
        for p in {r[2] for r in played if r[0] == season}:
            past = [r for r in played if r[0] == season and r[2] == p and r[4] <= date]
            member = past and team(max(past, key=lambda r: (r[4], r[3]))) == side
            out = member and (season, p, game) not in rows
            if out or any(r[2] == p for r in here):
                for r in here:
                    if r[2] != p:
                        found[season, side, p, r[2]][not out].append(r)
    mean = lambda rows, c: pytest.approx(np.mean(v)) if (v := [r[c] for r in rows if r[c] is not None]) else None
    return {k: (len(a), len(b), mean(a, 5), mean(b, 5), mean(a, 6), mean(b, 6)) for k, (a, b) in found.items() if a}


def test_absences_follow_the_latest_team(spark):
    rng = np.random.default_rng(8)
    log = []
    for p in range(9):
        for g in range(24):
            # Two teams play each day, some days twice; player 0 moves to the other team and back.
            side = (p % 2) ^ (p == 0 and 8 <= g < 16)
            if rng.random() < 0.6:
                minutes = (None, 0.0, 12.0, 30.0)[rng.integers(4)]
                log.append(("s", f"n{p}", p, 2 * g, day(g // 2 * 2), None if rng.random() < 0.1 else float(rng.integers(60)), minutes, ("AAAA vs. BBBB", "BBBB @ AAAA")[side]))
    log.append(("s", "n9", 9, 500, day(3), 10.0, 10.0, "AAAA"))
    got = matchups.absence_boost(spark.createDataFrame(log, LOG)).collect()
    assert {(r.season, r.team, r.out_id, r.player_id): (r.games_out, r.games_with, r.dkp_out, r.dkp_with, r.minutes_out, r.minutes_with) for r in got} == plain_boosts(log)
    assert all((r.out_name, r.name) == (f"n{r.out_id}", f"n{r.player_id}") for r in got)
    assert all((r.boost is None) == (r.dkp_out is None or r.dkp_with is None) for r in got)


def test_season_jobs_have_one_row_per_key(spark, sf001):
    for job, key in ((jobs.opponent_difficulty, ["season", "opponent", "position"]), (jobs.absence_boost, ["season", "team", "out_id", "player_id"])):
        got = job(spark, sf001).toPandas()
        assert len(got) and not got.duplicated(key).any()
