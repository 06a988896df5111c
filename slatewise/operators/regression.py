"""Least squares on expanding windows: for every period, weights learned from all earlier periods.

Cross products are summed per period and then run over the periods, so the rows are read once however
many periods there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def expanding_weights(rows: DataFrame, period: str, features: Sequence[str], target: str, penalty: float = 1.0) -> DataFrame:
    """(period, n_train, n, weights, rmse) of each period after the first one.

    ``weights`` minimise the squared error plus ``penalty`` times the squared weights over the rows of all
    earlier periods, and ``rmse`` is their error on the period's own rows.  Features and target have no nulls.
    """
    columns = [*features, target]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.groupBy(period).agg(F.count("*").alias("n"), F.array(*[
        F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]).alias("own"))
    # One row per period: the running sums are small whatever the number of rows.
    earlier = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    before = F.array(*[F.sum(F.get("own", F.lit(k))).over(earlier) for k in range(len(pairs))])
    sums = sums.select(period, F.sum("n").over(earlier).alias("n_train"), "n", "own", before.alias("before")).where("n_train > 0")
    size = len(features)

    def square(flat: np.ndarray) -> np.ndarray:
        out = np.zeros((size + 1, size + 1))
        for value, (i, j) in zip(flat, pairs):
            out[i, j] = out[j, i] = value
        return out

    @F.pandas_udf(ArrayType(DoubleType()))
    def solved(before: pd.Series, own: pd.Series) -> pd.Series:
        out = []
        for past, now in zip(before, own):
            past, now = square(past), square(now)
            w = np.linalg.solve(past[:size, :size] + penalty * np.eye(size), past[:size, size])
            error = np.append(w, -1.0)
            out.append([*w, max(error @ now @ error, 0.0)])
        return pd.Series(out, index=before.index)

    found = sums.withColumn("_w", solved("before", "own"))
    return found.select(period, "n_train", "n", F.slice("_w", 1, size).alias("weights"),
                        F.sqrt(F.get("_w", F.lit(size)) / F.col("n")).alias("rmse"))


def source_blend(compared: DataFrame, scorecard: DataFrame, sources: Sequence[str], penalty: float = 1.0) -> DataFrame:
    """Per date, the mix of the sources that fitted all earlier dates best, its error and the best single source."""
    fitted = expanding_weights(compared, "game_date", sources, "actual", penalty)
    best = scorecard.where("rmse is not null").groupBy("game_date").agg(F.min(F.struct("rmse", "source")).alias("b"))
    weights = [F.get("weights", F.lit(i)).alias(f"w_{s}") for i, s in enumerate(sources)]
    return fitted.join(best, "game_date", "left").select(
        "game_date", "n_train", "n", *weights, F.col("rmse").alias("blend_rmse"),
        F.col("b.source").alias("best_source"), F.col("b.rmse").alias("best_rmse"))


#: What is known of a game before its date.
GAME_FEATURES = ("one", "known", "season_mean", "recent", "recent_known", "minutes", "home", "rest", "allowed")


def game_features(log: DataFrame) -> DataFrame:
    """Add ``GAME_FEATURES`` and ``month`` to scored games that have a ``matchup``.

    Every average is over games dated before the row's game, and 0 where there are none.
    """
    day = F.datediff("game_date", F.lit("1970-01-01").cast("date"))
    player = Window.partitionBy("season", "player_id").orderBy("_day")
    season, recent = player.rangeBetween(Window.unboundedPreceding, -1), player.rangeBetween(-21, -1)
    opponent = Window.partitionBy("season", "_opponent").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    log = log.withColumns({"_day": day, "_opponent": F.regexp_extract("matchup", r" (?:vs\.|@) (.*)$", 1)})
    log = log.withColumns({
        "season_mean": F.avg("dkp").over(season), "recent": F.avg("dkp").over(recent), "minutes": F.avg("minutes").over(recent),
        "rest": F.least(F.col("_day") - F.max("_day").over(season), F.lit(7)), "allowed": F.avg("dkp").over(opponent)})
    known = {"known": F.col("season_mean").isNotNull().cast("double"), "recent_known": F.col("recent").isNotNull().cast("double"),
             "home": F.col("matchup").contains(" vs. ").cast("double"), "one": F.lit(1.0), "month": F.trunc("game_date", "month")}
    out = log.withColumns(known)
    return out.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in GAME_FEATURES}).drop("_day", "_opponent")


def learned_projection(log: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Projected points of every scored game after the first month, each month learned from those before it."""
    games = game_features(log.where("dkp is not null"))
    weights = F.broadcast(expanding_weights(games, "month", GAME_FEATURES, "dkp", penalty).select("month", "weights"))
    proj = sum(F.col(f) * F.get("weights", F.lit(i)) for i, f in enumerate(GAME_FEATURES))
    return games.join(weights, "month").select(
        F.lit("learned").alias("model"), "season", "player_id", "game_id", "game_date", "name", proj.alias("proj"), "dkp")
