"""Result-slate players, the vendor model, classic salaries and daily results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.codes import BASKETBALL_CODE, slate_type_name

SLATE_PLAYER_COLUMNS = ("result_id", "game_date", "slate_id", "slate_type", "name", "dk_name",
                        "salary", "position", "team", "opponent", "schedule_id", "projected_fpts")


def basketball_result_slates(result_slates: DataFrame) -> DataFrame:
    """Distinct result-slate documents of basketball (redeliveries are exact copies)."""
    return (result_slates.where(F.col("sport") == BASKETBALL_CODE)
            .dropDuplicates(["_id"]))


def slate_players(result_slates: DataFrame) -> DataFrame:
    """One row per player listed on each basketball result slate.

    A missing projection reads as 0; a missing salary stays NULL.
    """
    slates = basketball_result_slates(result_slates).select(
        F.col("_id").alias("result_id"), F.col("feed_date").alias("game_date"),
        F.col("siteSlateId").alias("slate_id"), slate_type_name("slateType").alias("slate_type"),
        F.explode("slatePlayers").alias("p"))
    return slates.select(
        "result_id", "game_date", "slate_id", "slate_type", F.col("p.name").alias("name"),
        F.col("p.dkName").alias("dk_name"), F.col("p.salary").alias("salary"),
        F.col("p.slatePosition").alias("position"), F.col("p.team").alias("team"),
        F.col("p.opponent").alias("opponent"), F.col("p.scheduleId").alias("schedule_id"),
        F.coalesce(F.col("p.projectedFpts"), F.lit(0.0)).alias("projected_fpts"))


def classic_projections(players: DataFrame) -> DataFrame:
    """The vendor model: distinct classic-slate (date, name, projection, salary)."""
    return (players.where(F.col("slate_type") == "CLASSIC")
            .select("game_date", "name", F.col("projected_fpts").alias("proj"), "salary")
            .distinct()
            .select(F.lit("vendor").alias("model"), "game_date", "name", "proj", "salary"))


def classic_salaries(players: DataFrame) -> DataFrame:
    """Distinct classic-slate salary of each name per date."""
    return (players.where((F.col("slate_type") == "CLASSIC") & F.col("salary").isNotNull())
            .select("game_date", "name", "salary").distinct())


def daily_results(first_games: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each day's results per player with classic salary, on dates with salary data.

    A player with two classic salaries gives two rows; one with none keeps a
    NULL salary.  Dates without any salary row give nothing.

    Salaries come out of nested lists, so there are far more of them than the size
    of their files suggests: both sides are shuffled, neither is broadcast.
    """
    dates = salaries.select("game_date").distinct()
    games = first_games.join(dates, "game_date", "left_semi")
    return (games.join(salaries.hint("merge"), ["game_date", "name"], "left")
            .select("game_date", "name", "salary", "dkp", "minutes", "pts", "ast", "reb",
                    "stl", "blk", "tov"))


def available_dates(df: DataFrame, required: DataFrame, missing: bool = False) -> DataFrame:
    """Rows whose ``game_date`` has prerequisite data, or (``missing``) lacks it."""
    return df.join(required.select("game_date").distinct(), "game_date",
                   "left_anti" if missing else "left_semi")
