"""Contest entries are the largest table: what is shuffled of them, and how often."""

import datetime
import re

from slatewise.operators import matchups
from slatewise.plans import entries as jobs

DAY = datetime.date(2031, 1, 7)
NOW = datetime.datetime(2031, 1, 7, 12)


def shuffles(df, capsys):
    """Keys of the hash shuffles in the plan of ``df``."""
    capsys.readouterr()
    df.explain()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)]


def directory(spark):
    return spark.createDataFrame([(7, DAY, 70)], "contest_id long, game_date date, slate_id long")


def test_standings_score_entries_once(spark, monkeypatch, capsys):
    scores = spark.createDataFrame([(1, 7, "ann", DAY, 30.0), (2, 7, "bob", DAY, 20.0)],
                                   "entry_id long, contest_id long, entrant string, game_date date, score double").repartition("entrant")
    monkeypatch.setattr(jobs, "entry_scores", lambda *_: scores)
    found = jobs.contest_standings(spark, "")
    assert ["entrant"] not in shuffles(found, capsys)
    assert sorted((r.entry_id, r.rank, r.behind) for r in found.collect()) == [(1, 1, 0.0), (2, 2, 10.0)]


def test_no_task_fits_a_whole_season(spark, capsys):
    log = spark.createDataFrame([("a", p, 20.0 + p, 30.0, f"AAAA @ T{p}") for p in range(3)],
                                "season string, player_id long, dkp double, minutes double, matchup string")
    roster = spark.createDataFrame([("a", p, f"P{p}", "AAAA", "C", "1") for p in range(3)],
                                   "season string, player_id long, name string, team string, position string, listed_at string")
    found = matchups.opponent_difficulty(log, roster)
    capsys.readouterr()
    found.explain()
    assert "InPandas" not in capsys.readouterr().out
    assert sorted(r.allowed for r in found.collect()) == [20.0, 21.0, 22.0]
