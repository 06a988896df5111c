"""Lobby, salary-sheet and money-line jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import lobby as lb
from slatewise.operators import money_lines as ml
from slatewise.sources import sheets as sh
from slatewise.operators.history import salary_history_series as history_series
from slatewise.sources.pages import history_records
from slatewise.sources.tables import read_feed


def lobby_game_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game day of every lobby snapshot, with slate and contest counts."""
    return lb.lobby_game_days(read_feed(spark, base_dir, "lobby_snapshots"))


def lobby_slates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slates of each snapshot's game day with decoded type and local start."""
    return lb.lobby_slates(read_feed(spark, base_dir, "lobby_snapshots"))


def lobby_contests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basketball contests of each snapshot's game day."""
    return lb.lobby_contests(read_feed(spark, base_dir, "lobby_snapshots"))


def contest_fill_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state of each basketball contest with fill rate and first/last sighting."""
    return lb.contest_fill_latest(read_feed(spark, base_dir, "lobby_snapshots"))


def draftables_from_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest salary sheet of every slate, one row per draftable player."""
    return sh.parse_draftable_sheets(sh.latest_sheets(read_feed(spark, base_dir, "salary_sheets")))


def sheet_roster_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster slot names of each salary sheet, in order."""
    return sh.parse_roster_slots(read_feed(spark, base_dir, "salary_sheets"))


def classic_slate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (slate_id, game_date) of classic lobby slates."""
    return (lobby_slates(spark, base_dir).where(F.col("slate_type") == "CLASSIC")
            .select("slate_id", "game_date").distinct())


def player_salary_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """A player's classic salary and average points over the season's slates."""
    from pyspark.sql import Window
    rows = (draftables_from_sheets(spark, base_dir)
            .join(classic_slate_keys(spark, base_dir), "slate_id")
            .select("game_date", "name", "slate_id", "salary", "avg_points"))
    daily = rows.groupBy("name", "game_date").agg(
        F.min("salary").alias("salary_min"), F.max("salary").alias("salary_max"),
        F.max("avg_points").alias("avg_points_max"), F.count_distinct("slate_id").alias("n_slates"))
    prev = F.lag("salary_max").over(Window.partitionBy("name").orderBy("game_date"))
    return daily.withColumn("salary_change", (F.col("salary_max") - prev).cast("int"))


def money_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each basketball result slate with its GPP and cash lines."""
    return ml.money_lines(read_feed(spark, base_dir, "result_slates"),
                          read_feed(spark, base_dir, "slate_summaries"))


def cash_line_slates(spark: SparkSession, base_dir: str, minimum: float = 100.0) -> DataFrame:
    """Slates whose cash line is at least ``minimum``: the ones worth backtesting."""
    return ml.cash_line_slates(money_lines(spark, base_dir), minimum)


def salary_history_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and three sites' salaries of each player over time, from the salary history pages.

    Lines that a page repeats count once.
    """
    return history_series(history_records(read_feed(spark, base_dir, "history_pages"))).distinct()
