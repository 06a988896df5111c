"""Site points of a box-score line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Classic scoring: points per unit of each stat, and the bonuses for two and
# three stats of at least ten (the bonuses stack).
DEFAULT_WEIGHTS = {
    "pts": 1.0,
    "fg3m": 0.5,
    "reb": 1.25,
    "ast": 1.5,
    "stl": 2.0,
    "blk": 2.0,
    "tov": -0.5,
}
DOUBLE_DOUBLE_BONUS = 1.5
TRIPLE_DOUBLE_BONUS = 3.0
DOUBLE_STATS = ("pts", "reb", "ast", "stl", "blk")
DOUBLE_THRESHOLD = 10


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_count(pts="pts", reb="reb", ast="ast", stl="stl", blk="blk") -> Column:
    """How many of the five stats reach ten; a NULL stat counts as 0."""
    terms = [F.when(F.coalesce(_c(c), F.lit(0)) >= DOUBLE_THRESHOLD, 1).otherwise(0)
             for c in (pts, reb, ast, stl, blk)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def line_points(pts="pts", fg3m="fg3m", reb="reb", ast="ast", stl="stl", blk="blk",
                   tov="tov", weights: dict[str, float] | None = None) -> Column:
    """Site points of a stat line, NULL when any scored stat is NULL.

    ``weighted sum + 1.5 if double_count >= 2 + 3 if double_count >= 3``.
    """
    w = {**DEFAULT_WEIGHTS, **(weights or {})}
    cols = {"pts": pts, "fg3m": fg3m, "reb": reb, "ast": ast, "stl": stl, "blk": blk, "tov": tov}
    base = None
    for name, c in cols.items():
        term = _c(c).cast("double") * F.lit(float(w[name]))
        base = term if base is None else base + term
    dc = double_count(pts, reb, ast, stl, blk)
    bonus = (F.when(dc >= 2, F.lit(DOUBLE_DOUBLE_BONUS)).otherwise(F.lit(0.0))
             + F.when(dc >= 3, F.lit(TRIPLE_DOUBLE_BONUS)).otherwise(F.lit(0.0)))
    return base + bonus
