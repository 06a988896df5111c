"""Game log, player profiles, projections and their accuracy."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import accuracy as acc
from slatewise.operators import gamelog as gl
from slatewise.operators import projections as pj
from slatewise.operators import results as rs
from slatewise.session import ensure_rdd_checkpoint_dir
from slatewise.sources.tables import read_feed

#: Models of a default backfill.
DEFAULT_MODELS = ("season_avg", "rolling_avg_5", "vendor")
FLAGSHIP_MODEL = "rolling_avg_5"


def game_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored game log: one current line per player and game, named from the roster."""
    return gl.game_log(read_feed(spark, base_dir, "box_scores"), read_feed(spark, base_dir, "roster"))


def materialized_game_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The game log written once to the shared checkpoint folder.

    Jobs that read the log more than once (projections, results and the
    season's date range) scan the raw box scores a single time.
    """
    ensure_rdd_checkpoint_dir(spark)
    return game_log(spark, base_dir).checkpoint(eager=True)


def first_game_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stat line per player name and game date."""
    return gl.first_game_per_day(game_log(spark, base_dir))


def stat_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player-games whose stat lines changed after first delivery."""
    return gl.stat_corrections(read_feed(spark, base_dir, "box_scores"))


def team_game_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game and team totals, checked against the win/loss flag."""
    return gl.team_game_totals(read_feed(spark, base_dir, "box_scores"))


def player_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and player: games, mean points, points per minute and their variation."""
    return gl.player_profile(game_log(spark, base_dir))


def points_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of points per position group and month."""
    return gl.points_quantiles(game_log(spark, base_dir), read_feed(spark, base_dir, "roster"))


def season_date_range(log: DataFrame):
    """[first game date, last game date + 1 day) of a game log (two scalars)."""
    row = log.agg(F.min("game_date").alias("lo"), F.max("game_date").alias("hi")).first()
    if row["lo"] is None:
        return "1970-01-01", "1970-01-01"
    return str(row["lo"]), str(row["hi"] + datetime.timedelta(days=1))


def _range(log: DataFrame, start, end):
    if start is None or end is None:
        lo, hi = season_date_range(log)
        start = lo if start is None else start
        end = hi if end is None else end
    return start, end


def season_avg_projection(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Season-average projection for every date of [start, end) (default: the season)."""
    log = game_log(spark, base_dir)
    start, end = _range(log, start, end)
    return pj.season_avg_projection(log, start, end)


def rolling_avg_projection(spark: SparkSession, base_dir: str, start=None, end=None,
                           n: int = 5) -> DataFrame:
    """Mean of each player's latest ``n`` earlier games for every date of [start, end)."""
    log = game_log(spark, base_dir)
    start, end = _range(log, start, end)
    return pj.rolling_avg_projection(log, start, end, n)


def slate_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per player of each basketball result slate."""
    return rs.slate_players(read_feed(spark, base_dir, "result_slates"))


def classic_projections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor model: distinct classic-slate projections per date and name."""
    return rs.classic_projections(slate_players(spark, base_dir))


def classic_salaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct classic-slate salary of each name per date."""
    return rs.classic_salaries(slate_players(spark, base_dir))


def daily_results(spark: SparkSession, base_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Each day's results per player with classic salary, on dates with salaries."""
    log = game_log(spark, base_dir) if log is None else log
    return rs.daily_results(gl.first_game_per_day(log), classic_salaries(spark, base_dir))


def projection_backfill(spark: SparkSession, base_dir: str, start=None, end=None,
                        models=DEFAULT_MODELS, log: DataFrame | None = None) -> DataFrame:
    """Every player projected for every date of [start, end) by several models."""
    for m in models:
        pj.parse_model(m)
    log = materialized_game_log(spark, base_dir) if log is None else log
    start, end = _range(log, start, end)
    vendor = classic_projections(spark, base_dir) if "vendor" in models else None
    return pj.project(log, start, end, models, vendor)


def matched_projections(spark: SparkSession, base_dir: str, start=None, end=None,
                        models=DEFAULT_MODELS) -> DataFrame:
    """Each projection paired with the actual score of that date."""
    log = materialized_game_log(spark, base_dir)
    return acc.match_projections(projection_backfill(spark, base_dir, start, end, models, log),
                                 daily_results(spark, base_dir, log))


def daily_accuracy(spark: SparkSession, base_dir: str, start=None, end=None,
                   models=DEFAULT_MODELS) -> DataFrame:
    """Accuracy metrics per model and date."""
    log = materialized_game_log(spark, base_dir)
    results = acc.with_results_per_day(daily_results(spark, base_dir, log))
    matched = acc.match_projections(projection_backfill(spark, base_dir, start, end, models, log), results)
    return acc.daily_accuracy(matched)


def rolling_accuracy_flagship(spark: SparkSession, base_dir: str) -> DataFrame:
    """How accurate a five-game rolling average was on each day of the season."""
    return daily_accuracy(spark, base_dir, models=(FLAGSHIP_MODEL,))


def model_accuracy_summary(spark: SparkSession, base_dir: str, start=None, end=None,
                           models=DEFAULT_MODELS) -> DataFrame:
    """Unweighted mean of each daily accuracy metric per model."""
    return acc.model_summary(daily_accuracy(spark, base_dir, start, end, models))
