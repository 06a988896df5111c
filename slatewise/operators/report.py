"""The daily report: actual points beside five projection sources, their
errors, scorecards and value rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.numbers import points_per_thousand

SOURCES = ("vendor", "gridline", "five_game", "range_quant", "season_baseline")
COMPARISON_COLUMNS = ("game_date", "name", "actual", "salary", *SOURCES)


def compare_sources(site_results: DataFrame, vendor_lines: DataFrame, wide: DataFrame) -> DataFrame:
    """Inner join of actual points, the vendor file and the other sources on
    (game_date, name); all pairings count.  NULLs become 0 after the joins."""
    actual = site_results.select("game_date", "name", F.col("dk_points").alias("actual"))
    vendor = vendor_lines.select("game_date", "name", "salary", F.col("projection").alias("vendor"))
    others = wide.select("game_date", "name", *SOURCES[1:])
    joined = actual.join(vendor, ["game_date", "name"]).join(others, ["game_date", "name"])
    return zero_fill(joined.select(*COMPARISON_COLUMNS), ["actual", "salary", *SOURCES])


def zero_fill(df: DataFrame, cols) -> DataFrame:
    """Missing points, projections and salaries become 0."""
    return df.select(*[F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)
                       if c in cols else F.col(c) for c in df.columns])


def projection_errors(compared: DataFrame) -> DataFrame:
    """One row per comparison row and source: absolute, squared and relative error."""
    long = compared.unpivot(["game_date", "name", "actual", "salary"], list(SOURCES),
                            "source", "projection")
    a, p = F.col("actual"), F.col("projection")
    return long.select(
        "game_date", "name", "source", "actual", "projection", "salary",
        F.abs(a - p).alias("abs_error"), F.pow(a - p, 2).alias("sq_error"),
        F.try_divide(F.abs(a - p), F.when(a != 0, a)).alias("rel_error"))


def source_scorecard(errors: DataFrame) -> DataFrame:
    """MAE, RMSE and actual-over-projected ratio per date and source."""
    return errors.groupBy("game_date", "source").agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg("sq_error")).alias("rmse"),
        F.try_divide(F.sum("actual"), F.when(F.sum("projection") != 0, F.sum("projection"))).alias("ratio"))


def weighted_scorecard(errors: DataFrame) -> DataFrame:
    """Salary-weighted MAE, RMSE and actual-over-projected ratio per date and source."""
    w = F.col("salary").cast("double")

    def ratio(num: Column, den: Column) -> Column:
        return F.try_divide(num, F.when(den != 0, den))

    sw = F.sum(w)
    return errors.groupBy("game_date", "source").agg(
        ratio(F.sum(w * F.col("abs_error")), sw).alias("w_mae"),
        F.sqrt(ratio(F.sum(w * F.col("sq_error")), sw)).alias("w_rmse"),
        ratio(F.sum(w * F.col("actual")), F.sum(w * F.col("projection"))).alias("w_ratio"))


def _top(df: DataFrame, keys, order, k: int) -> DataFrame:
    """Rows ranked 1..k per key.  ``row_number <= k`` plans a per-group limit
    before the shuffle, so a hot date never ships all its rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def best_value(compared: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the k highest points per 1,000 salary, zero salaries excluded."""
    df = compared.where(F.col("salary") > 0).withColumn(
        "value", points_per_thousand("actual", "salary"))
    order = [F.desc("value"), F.asc("name"), F.desc("salary"), F.desc("actual"), *[F.asc(s) for s in SOURCES]]
    return _top(df, ["game_date"], order, k).select(
        "game_date", "rank", "name", "salary", "actual", "value", *SOURCES)


def worst_value(compared: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the k lowest points per 1,000 salary (NULL for zero salary, ranked last)."""
    df = compared.withColumn("value", points_per_thousand("actual", "salary"))
    order = [F.asc_nulls_last("value"), F.desc("salary"), F.asc("name"), F.asc("actual")]
    return _top(df, ["game_date"], order, k).select(
        "game_date", "rank", "name", "salary", "actual", "value")


def top_hits(errors: DataFrame, k: int = 10) -> DataFrame:
    """Per date and source, the k smallest relative errors (both values 0 excluded)."""
    df = errors.where(~((F.col("actual") == 0) & (F.col("projection") == 0)))
    order = [F.asc_nulls_last("rel_error"), F.asc("name"), F.asc("abs_error"), F.asc("projection")]
    return _top(df, ["game_date", "source"], order, k).select(
        "game_date", "source", "rank", "name", "actual", "projection", "rel_error")


def top_misses(errors: DataFrame, k: int = 10) -> DataFrame:
    """Per date and source, the k largest relative errors.

    Zero actual with a non-zero projection is infinitely wrong: those rank
    first, by projection descending.
    """
    infinite = (F.col("actual") == 0) & (F.col("projection") != 0)
    df = errors.withColumn("_inf", infinite)
    order = [F.desc("_inf"), F.desc(F.when(F.col("_inf"), F.col("projection"))),
             F.desc_nulls_last("rel_error"), F.asc("name"), F.asc("projection")]
    return _top(df, ["game_date", "source"], order, k).select(
        "game_date", "source", "rank", "name", "actual", "projection", "rel_error")
