"""Box-score lines to the scored game log, and what derives from it directly.

Feeds deliver a player's line of a game more than once: exact repeats, late
lines and stat corrections.  The current line of a (player, game) is the one
fetched last.  Choosing it is an aggregate, not a window, so Spark reduces
repeats map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.scoring import double_count, line_points
from slatewise.functions.text import collapse_spaces
from slatewise.functions.timefmt import parse_game_date

#: Integer stat columns of a box-score line.
STAT_COLUMNS = ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
                "ast", "stl", "blk", "tov", "pf", "plus_minus")

#: Columns of the scored game log.
GAME_LOG_COLUMNS = ("season", "season_type", "player_id", "name", "game_id", "game_date",
                    "minutes", "pts", "fg3m", "reb", "ast", "stl", "blk", "tov",
                    "double_count", "dkp")

#: Order that picks a line among those fetched at the same instant, then the
#: other scored stats and the carried columns.  Only these columns are read,
#: so the scan skips the stats the game log does not use.
TIE_ORDER = ("pts", "reb", "ast", "min")
_OTHER = ("fg3m", "stl", "blk", "tov", "season", "season_type", "game_date", "matchup", "wl")


def _line_struct(order: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def current_lines(box_scores: DataFrame) -> DataFrame:
    """One line per (player_id, game_id): the greatest ``fetched_at``.

    Lines fetched at the same instant fall back to the greater
    (pts, reb, ast, minutes), then the remaining stats.  Returns the raw
    columns plus ``fetched_at``.
    """
    order = ("fetched_at",) + TIE_ORDER + _OTHER
    best = F.max(_line_struct(order)).alias("line")
    return (box_scores.groupBy("player_id", "game_id").agg(best)
            .select("player_id", "game_id", "line.*"))


def earliest_lines(box_scores: DataFrame) -> DataFrame:
    """One line per (player_id, game_id): the smallest ``fetched_at``, then the smaller stats."""
    order = ("fetched_at",) + TIE_ORDER + _OTHER
    first = F.min(_line_struct(order)).alias("line")
    return (box_scores.groupBy("player_id", "game_id").agg(first)
            .select("player_id", "game_id", "line.*"))


def score_lines(lines: DataFrame) -> DataFrame:
    """Add ``double_count`` and ``dkp`` to stat lines."""
    return (lines.withColumn("double_count", double_count())
            .withColumn("dkp", line_points()))


def roster_names(roster: DataFrame) -> DataFrame:
    """Per (season, player_id): the name of the latest listing, spaces tidied."""
    latest = F.max(F.struct("listed_at", "name", "team", "position")).alias("r")
    return (roster.groupBy("season", "player_id").agg(latest)
            .select("season", "player_id", collapse_spaces("r.name").alias("name"),
                    F.col("r.team").alias("team"), F.col("r.position").alias("position")))


def game_log(box_scores: DataFrame, roster: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scored game log: one current line per player and game, named from the roster.

    ``extra`` names further columns of the lines to keep.

    Lines whose date does not parse drop; so do players without a roster row
    of the same season.
    """
    lines = current_lines(box_scores).withColumn("game_date", parse_game_date("game_date"))
    lines = lines.where(F.col("game_date").isNotNull()).withColumnRenamed("min", "minutes")
    names = roster_names(roster).select("season", "player_id", "name")
    return score_lines(lines.join(names, ["season", "player_id"], "inner")).select(*GAME_LOG_COLUMNS, *extra)


def first_game_per_day(log: DataFrame) -> DataFrame:
    """One line per (game_date, name): the smallest game_id (then player_id)."""
    cols = ("player_id", "dkp", "minutes", "pts", "ast", "reb", "stl", "blk", "tov")
    first = F.min(F.struct("game_id", *cols)).alias("g")
    return (log.groupBy("game_date", "name").agg(first)
            .select("game_date", "name", "g.player_id", "g.game_id", "g.dkp", "g.minutes",
                    "g.pts", "g.ast", "g.reb", "g.stl", "g.blk", "g.tov"))


def filter_games(log: DataFrame, before=None, on=None) -> DataFrame:
    """Games strictly before a date, or exactly on it."""
    if before is not None:
        log = log.where(F.col("game_date") < F.lit(before).cast("date"))
    if on is not None:
        log = log.where(F.col("game_date") == F.lit(on).cast("date"))
    return log


def stat_corrections(box_scores: DataFrame) -> DataFrame:
    """Player-games whose stat line changed after first delivery.

    ``n_versions`` counts distinct stat lines (minutes and the integer stats);
    ``delta_dkp`` is the latest line's points minus the earliest line's.
    """
    stat_cols = ["min", *STAT_COLUMNS]
    versions = (box_scores.select("player_id", "game_id", *stat_cols).dropDuplicates()
                .groupBy("player_id", "game_id").agg(F.count(F.lit(1)).alias("n_versions"))
                .where(F.col("n_versions") >= 2))
    first = score_lines(earliest_lines(box_scores)).select(
        "player_id", "game_id", F.col("fetched_at").alias("first_fetched_at"),
        F.col("dkp").alias("first_dkp"))
    last = score_lines(current_lines(box_scores)).select(
        "player_id", "game_id", F.col("fetched_at").alias("last_fetched_at"),
        F.col("dkp").alias("last_dkp"))
    return (versions.join(first, ["player_id", "game_id"]).join(last, ["player_id", "game_id"])
            .select("player_id", "game_id", "first_fetched_at", "last_fetched_at", "n_versions",
                    "first_dkp", "last_dkp", (F.col("last_dkp") - F.col("first_dkp")).alias("delta_dkp")))


def team_game_totals(box_scores: DataFrame) -> DataFrame:
    """Per game and team: players, points, site points and the result.

    ``wl_consistent`` says whether the points, compared with the opponent's
    row, agree with the feed's win/loss flag (NULL without an opponent row).
    """
    lines = score_lines(current_lines(box_scores).withColumnRenamed("min", "minutes")
                        .withColumn("game_date", parse_game_date("game_date"))
                        .where(F.col("game_date").isNotNull()))
    m = F.regexp_extract("matchup", r"^(.*?) (vs\.|@) (.*)$", 0)
    lines = (lines.where(m != "")
             .withColumn("team", F.regexp_extract("matchup", r"^(.*?) (?:vs\.|@) (.*)$", 1))
             .withColumn("opponent", F.regexp_extract("matchup", r"^(.*?) (?:vs\.|@) (.*)$", 2))
             .withColumn("home", F.col("matchup").contains(" vs. ")))
    wins = F.sum(F.when(F.col("wl") == "W", 1).otherwise(0))
    losses = F.sum(F.when(F.col("wl") == "L", 1).otherwise(0))
    totals = (lines.groupBy("game_id", "team").agg(
        F.min("game_date").alias("game_date"), F.min("opponent").alias("opponent"),
        F.bool_or("home").alias("home"), F.count(F.lit(1)).alias("players"),
        F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("pts"),
        F.sum("dkp").alias("dkp"), wins.alias("_w"), losses.alias("_l")))
    totals = totals.withColumn("wl", F.when(F.col("_w") > F.col("_l"), "W").otherwise("L"))
    opp = totals.select("game_id", F.col("team").alias("opponent"), F.col("pts").alias("_opp_pts"))
    agree = (((F.col("pts") > F.col("_opp_pts")) & (F.col("wl") == "W"))
             | ((F.col("pts") < F.col("_opp_pts")) & (F.col("wl") == "L")))
    return (totals.join(opp, ["game_id", "opponent"], "left")
            .select("game_id", "team", "game_date", "opponent", "home", "players", "pts", "dkp",
                    "wl", F.when(F.col("_opp_pts").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(agree).alias("wl_consistent")))


def player_profile(log: DataFrame) -> DataFrame:
    """Per season and player: games, mean points and points per minute, with
    their coefficients of variation (sample deviation / mean)."""
    dkpm = F.try_divide(F.col("dkp"), F.when(F.col("minutes") != 0, F.col("minutes")))
    prof = log.groupBy("season", "player_id").agg(
        F.max("name").alias("name"), F.count(F.lit(1)).alias("games"),
        F.avg("dkp").alias("dkp_mean"), F.stddev_samp("dkp").alias("_dkp_sd"),
        F.avg(dkpm).alias("dkpm_mean"), F.stddev_samp(dkpm).alias("_dkpm_sd"))
    return prof.select(
        "season", "player_id", "name", "games", "dkp_mean",
        F.try_divide(F.col("_dkp_sd"), F.col("dkp_mean")).alias("dkp_cv"), "dkpm_mean",
        F.try_divide(F.col("_dkpm_sd"), F.col("dkpm_mean")).alias("dkpm_cv"))


def player_averages(log: DataFrame) -> DataFrame:
    """Games played, mean and sample deviation of points per season and player."""
    return log.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"), F.avg("dkp").alias("dkp_mean"),
        F.stddev_samp("dkp").alias("dkp_sd"))


def points_quantiles(log: DataFrame, roster: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of points per position group and month.

    The group is the first ``/`` token of the player's latest roster position.
    ``percentile_approx`` keeps a bounded sketch per group, so a hot group
    never needs all its values in one task.
    """
    pos = roster_names(roster).select("season", "player_id",
                                      F.get(F.split("position", "/"), 0).alias("position"))
    rows = (log.where(F.col("dkp").isNotNull() & (F.col("minutes") > 0))
            .join(pos, ["season", "player_id"], "left")
            .withColumn("month", F.trunc("game_date", "month")))
    q = F.percentile_approx("dkp", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (rows.groupBy("position", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("position", "month", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"), F.col("q")[3].alias("p90")))
