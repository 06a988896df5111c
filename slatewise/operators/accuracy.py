"""Projection accuracy: per model and date, then per model.

All metrics of a (model, date) come from one grouped aggregation: sums skip
NULLs while ``n`` counts every joined row, and any division by zero gives
NULL instead of NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY_METRICS = ("rmse", "nrmse", "mae", "nmae", "total_ratio", "coverage", "r2")


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def sse(p, a) -> Column:
    """Sum of squared errors."""
    return F.sum(F.pow(_c(p) - _c(a), 2))


def rmse(p, a) -> Column:
    """``sqrt(sse / n)`` where n counts every row, NULLs included."""
    return F.sqrt(F.try_divide(F.coalesce(sse(p, a), F.lit(0.0)), F.count(F.lit(1))))


def mae(p, a) -> Column:
    """``sum |p - a| / n`` where n counts every row."""
    return F.try_divide(F.coalesce(F.sum(F.abs(_c(p) - _c(a))), F.lit(0.0)), F.count(F.lit(1)))


def total_ratio(p, a) -> Column:
    """``sum p / sum a``; above 1 means over-projection."""
    return F.try_divide(F.sum(_c(p)), F.sum(_c(a)))


def tss(a) -> Column:
    """``sum (a - mean a)^2`` in one pass."""
    return F.var_pop(_c(a)) * F.count(_c(a))


def r_squared(p, a) -> Column:
    """``1 - sse / tss``; may be negative (this is not squared correlation)."""
    return F.lit(1.0) - F.try_divide(sse(p, a), tss(a))


RESULTS_PER_DAY = "_results"


def with_results_per_day(results: DataFrame) -> DataFrame:
    """Adds the number of result rows of each date, so the coverage denominator
    travels with the matched rows instead of needing a second pass."""
    days = results.groupBy("game_date").agg(F.count(F.lit(1)).alias(RESULTS_PER_DAY))
    return results.join(days, "game_date")


def match_projections(projections: DataFrame, results: DataFrame) -> DataFrame:
    """Pair each projection with the actual score on (game_date, name); all pairings count.

    Both sides grow with players and dates, so they are shuffled and neither is broadcast.
    """
    extra = [RESULTS_PER_DAY] if RESULTS_PER_DAY in results.columns else []
    return (projections.select("model", "game_date", "name", "proj")
            .join(results.select("game_date", "name", "dkp", "salary", *extra).hint("merge"), ["game_date", "name"])
            .select("model", "game_date", "name", "proj", "dkp", "salary", *extra))


def daily_accuracy(matched: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """RMSE, normalized RMSE, MAE, normalized MAE, total ratio, coverage and R^2.

    ``coverage`` is matched rows over all result rows of the date: taken from
    the matched rows' per-day count when present, else from ``results``.
    """
    p, a = F.col("proj"), F.col("dkp")
    n = F.count(F.lit(1))
    err = F.pow(p - a, 2)
    stats = matched.groupBy("model", "game_date").agg(
        n.alias("n"), F.coalesce(F.sum(err), F.lit(0.0)).alias("_sse"),
        F.coalesce(F.sum(F.abs(p - a)), F.lit(0.0)).alias("_sae"),
        F.sum(p).alias("_sp"), F.sum(a).alias("_sa"), F.avg(a).alias("_ma"),
        F.sum(err).alias("_sse_raw"), tss(a).alias("_tss"),
        *([F.max(RESULTS_PER_DAY).alias("_results")] if RESULTS_PER_DAY in matched.columns else []))
    if RESULTS_PER_DAY not in matched.columns:
        totals = results.groupBy("game_date").agg(F.count(F.lit(1)).alias("_results"))
        stats = stats.join(totals, "game_date", "left")
    rm = F.sqrt(F.try_divide(F.col("_sse"), F.col("n")))
    ma = F.try_divide(F.col("_sae"), F.col("n"))
    return (stats.select(
        "model", "game_date", "n", rm.alias("rmse"), F.try_divide(rm, F.col("_ma")).alias("nrmse"),
        ma.alias("mae"), F.try_divide(ma, F.col("_ma")).alias("nmae"),
        F.try_divide(F.col("_sp"), F.col("_sa")).alias("total_ratio"),
        F.try_divide(F.col("n"), F.col("_results")).alias("coverage"),
        (F.lit(1.0) - F.try_divide(F.col("_sse_raw"), F.col("_tss"))).alias("r2")))


def model_summary(accuracy: DataFrame) -> DataFrame:
    """Unweighted mean of each daily metric per model (not pooled metrics)."""
    return accuracy.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_days"), *[F.avg(m).alias(m) for m in ACCURACY_METRICS])
