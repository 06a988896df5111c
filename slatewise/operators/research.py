"""What to know before entering lineups: players' records, and teammates who score together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.numbers import points_per_thousand


def record_before(questions: DataFrame, log: DataFrame) -> DataFrame:
    """Add each player's record before the row's ``game_date``: rows of ``questions`` join ``log`` by exact name.

    The record covers the season of the player's latest earlier game.  Games and questions are merged in
    date order, so a question reads the last state before it and no row is made for dates between.
    """
    upto = Window.partitionBy("name", "season").orderBy("game_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    over = lambda c: c.over(upto)
    states = log.select("name", "game_date", F.struct(
        "season", over(F.count("*")).alias("games"), over(F.avg("dkp")).alias("dkp_mean"), over(F.stddev_samp("dkp")).alias("dkp_sd"),
        over(F.avg("minutes")).alias("minutes_mean"), F.col("game_date").alias("last_game")).alias("state")).distinct()
    rows = questions.select("name", "game_date", F.struct(*questions.columns).alias("row"))
    both = rows.unionByName(states, allowMissingColumns=True)
    # Questions come before the games of their own day.
    order = Window.partitionBy("name").orderBy("game_date", F.col("state").isNotNull(), "state.season")
    found = both.withColumn("state", F.last("state", ignorenulls=True).over(order)).where("row is not null")
    return found.select("row.*", F.coalesce("state.games", F.lit(0)).alias("games"), *[
        F.col(f"state.{c}").alias(c) for c in ("dkp_mean", "dkp_sd", "minutes_mean", "last_game")])


def slate_research_sheet(players: DataFrame, log: DataFrame) -> DataFrame:
    """Salary of each draftable player (game_date, slate_id, dk_id, name, salary) beside the record before the game day."""
    rows = record_before(players.select("game_date", "slate_id", "dk_id", "name", "salary"), log)
    return rows.withColumn("value", points_per_thousand("dkp_mean", "salary"))


def teammate_correlation(log: DataFrame) -> DataFrame:
    """Correlation of points over common games, for each pair of players of a team and season.

    ``log`` has the ``matchup`` of each scored game.  Pairs are made inside each game and team, and the
    correlation comes from sums that are merged before the shuffle.
    """
    rows = log.where("dkp is not null").select(
        "season", F.regexp_extract("matchup", r"^(.*?) (?:vs\.|@) ", 1).alias("team"), "game_id", "player_id", "name", "dkp").where("team <> ''")
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("game_id", "team", "season")] + [F.col("a.player_id") < F.col("b.player_id")])
    varies = (F.min("a.dkp") < F.max("a.dkp")) & (F.min("b.dkp") < F.max("b.dkp"))
    return pairs.groupBy("a.season", "a.team", F.col("a.player_id").alias("player_a"), F.col("b.player_id").alias("player_b")).agg(
        F.max("a.name").alias("name_a"), F.max("b.name").alias("name_b"), F.count("*").alias("games"),
        F.when(varies, F.try_divide(F.covar_pop("a.dkp", "b.dkp"), F.stddev_pop("a.dkp") * F.stddev_pop("b.dkp"))).alias("corr"))
