"""What changes a player's points from game to game: the opponent, and teammates who are out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.operators.gamelog import roster_names
from slatewise.session import ensure_rdd_checkpoint_dir

#: Largest distance of all effects of a season, together, from the exact fit.
TOLERANCE = 1e-7


def opponent_difficulty(log: DataFrame, roster: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Points that each opponent allows a position above or below what the players score otherwise.

    ``log`` has the ``matchup`` of each scored game.  Per season a level, a value of each player and an effect
    of each opponent and position are fitted together, with ``penalty`` times the squares of values and effects.
    Rows without points, minutes or opponent drop.  Rows are summed per player, opponent and position first, so
    the fit reads as many rows as players have opponents, however many games they played.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    ensure_rdd_checkpoint_dir(log.sparkSession)
    positions = roster_names(roster).select("season", "player_id", F.get(F.split("position", "/"), 0).alias("position"))
    rows = log.where(F.col("dkp").isNotNull() & (F.col("minutes") > 0) & F.col("matchup").rlike(r" (vs\.|@) "))
    rows = rows.withColumn("opponent", F.regexp_extract("matchup", r" (?:vs\.|@) (.*)$", 1)).join(positions, ["season", "player_id"], "left")
    met = F.struct("opponent", "position").alias("met")
    sums = rows.groupBy("season", "player_id", met).agg(F.count("*").alias("n"), F.sum("dkp").alias("points"))
    player = Window.partitionBy("season", "player_id")
    sums = sums.withColumns({"_damp": F.sum("n").over(player) + F.lit(float(penalty)), "_points": F.sum("points").over(player)}).checkpoint()
    return _effects(sums, penalty).select(
        "season", "met.opponent", "met.position", "games", (F.col("scored") / F.col("games")).alias("allowed"), F.col("x").alias("effect"))


def _effects(sums: DataFrame, penalty: float) -> DataFrame:
    """(season, met, games, scored, x): the effects ``x`` of every season by conjugate gradients.

    The level and the players' values that fit best are a function of the effects, so only these are unknowns.
    The system's least eigenvalue is at least the penalty, which bounds the error by the residual ``r``.
    """
    season = Window.partitionBy("season")
    share = F.col("n") / F.col("_damp")
    # What remains of a game's residual once the level and the player's value have taken their part.
    state = sums.groupBy("season", "met").agg(
        F.sum("n").alias("games"), F.sum("points").alias("scored"), F.sum(share * penalty).alias("free"),
        F.sum(F.col("points") - share * F.col("_points")).alias("r"), F.sum(F.col("points") * penalty / F.col("_damp")).alias("_level"))
    scaled = F.col("r") / (F.col("games") + penalty)
    state = state.withColumns({"_free": F.sum("free").over(season), "r": F.col("r") - F.col("free") * F.sum("_level").over(season) / F.sum("free").over(season)})
    state = state.drop("_level").withColumns({"x": F.lit(0.0), "p": scaled, "rz": F.sum(F.col("r") * scaled).over(season)}).checkpoint()
    while (state.groupBy("season").agg(F.sum(F.col("r") * F.col("r")).alias("rr")).agg(F.max("rr")).first()[0] or 0) > (TOLERANCE * penalty) ** 2:
        player = F.sum(F.col("n") * F.col("p")).over(Window.partitionBy("season", "player_id"))
        taken = sums.join(state.select("season", "met", "p"), ["season", "met"]).withColumn("_taken", share * player).groupBy(
            "season", "met").agg(F.sum("_taken").alias("_taken"))
        level = F.col("free") * F.sum(F.col("free") * F.col("p")).over(season) / F.col("_free")
        state = state.join(taken, ["season", "met"]).withColumn("_ap", (F.col("games") + penalty) * F.col("p") - F.col("_taken") - level)
        # A season that is solved exactly has no direction left and stays as it is.
        step = F.coalesce(F.try_divide(F.col("rz"), F.sum(F.col("p") * F.col("_ap")).over(season)), F.lit(0.0))
        state = state.withColumn("_step", step).withColumns({"x": F.col("x") + F.col("_step") * F.col("p"), "r": F.col("r") - F.col("_step") * F.col("_ap")})
        state = state.withColumn("_rz", F.sum(F.col("r") * scaled).over(season)).withColumn(
            "p", scaled + F.coalesce(F.try_divide("_rz", "rz"), F.lit(0.0)) * F.col("p"))
        state = state.withColumn("rz", F.col("_rz")).drop("_taken", "_ap", "_step", "_rz").checkpoint()
    return state


def stints(played: DataFrame) -> DataFrame:
    """(season, player_id, team, since, until): a player belongs to the team of the latest game up to a date.

    ``until`` is the first date with another team, or NULL.
    """
    days = played.groupBy("season", "player_id", "game_date").agg(F.max_by("team", "game_id").alias("team"))
    order = Window.partitionBy("season", "player_id").orderBy("game_date")
    changes = days.withColumn("_before", F.lag("team").over(order)).where(~F.col("_before").eqNullSafe(F.col("team")))
    return changes.select("season", "player_id", "team", F.col("game_date").alias("since"), F.lead("game_date").over(order).alias("until"))


def absence_boost(log: DataFrame) -> DataFrame:
    """Points and minutes of players in games that a teammate misses, beside those that both play.

    ``log`` has the ``matchup`` of each scored game.  A game of 0 minutes counts as missed, one without minutes
    as played.  A player misses the games of the team last played for; there is a row for each such player and
    everyone who played for the team in at least one of those games.
    """
    played = log.where("minutes is null or minutes <> 0").select(
        "season", F.regexp_extract("matchup", r"^(.*?) (?:vs\.|@) ", 1).alias("team"), "game_id", "game_date", "player_id", "name",
        "dkp", "minutes").where("team <> ''")
    games = played.groupBy("season", "team", "game_id").agg(F.max("game_date").alias("game_date"))
    names = played.groupBy("season", "player_id").agg(F.max("name").alias("out_name"))
    due = stints(played).join(games, ["season", "team"]).where("game_date >= since and (until is null or game_date < until)")
    missed = due.join(played.select("season", "player_id", "game_id"), ["season", "player_id", "game_id"], "left_anti")
    mates = missed.select("season", "team", "game_id", F.col("player_id").alias("out_id"), F.lit(True).alias("out")).unionByName(
        played.select("season", "team", "game_id", F.col("player_id").alias("out_id"), F.lit(False).alias("out")))
    out, together = F.col("out"), ~F.col("out")
    mean = lambda c, when: F.avg(F.when(when, F.col(c)))
    pairs = played.join(mates, ["season", "team", "game_id"]).where("player_id <> out_id")
    found = pairs.groupBy("season", "team", "out_id", "player_id").agg(
        F.max("name").alias("name"), F.count_if(out).alias("games_out"), F.count_if(together).alias("games_with"),
        mean("dkp", out).alias("dkp_out"), mean("dkp", together).alias("dkp_with"),
        mean("minutes", out).alias("minutes_out"), mean("minutes", together).alias("minutes_with")).where("games_out > 0")
    return found.join(names.withColumnRenamed("player_id", "out_id"), ["season", "out_id"]).select(
        "season", "team", "out_id", "player_id", "out_name", "name", "games_out", "games_with", "dkp_out", "dkp_with",
        "minutes_out", "minutes_with", (F.col("dkp_out") - F.col("dkp_with")).alias("boost"))
