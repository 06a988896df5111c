"""Writers of job outputs.

Dated tables are partitioned by ``game_date`` and written with dynamic
partition overwrite, so a rerun replaces exactly the dates it produces and
leaves every other date untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_daily(df: DataFrame, path: str, fmt: str = "parquet", extra_partitions=(), whole: bool = False) -> None:
    """Write a dated table; a rerun replaces only the dates (and extra partitions) it holds.

    ``whole`` replaces all dates, so that one without rows any more disappears.
    """
    cols = [*extra_partitions, "game_date"]
    writer = (df.hint("rebalance", *cols).write.mode("overwrite")
              .option("partitionOverwriteMode", "static" if whole else "dynamic")
              .partitionBy(*cols).format(fmt))
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def write_game_logs(df: DataFrame, path: str) -> None:
    """Write the scored game log by season, season type and date.

    Rows are clustered by player inside each file so a player's season reads
    from few row groups.  A large day is split over several tasks and files.
    """
    (df.hint("rebalance", "season", "season_type", "game_date").sortWithinPartitions("name", "game_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("season", "season_type", "game_date").parquet(path))


def write_raw_json(df: DataFrame, path: str) -> None:
    """Save nested records as JSON Lines by date (read back without ``multiLine``)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("game_date").json(path))


def write_summary(df: DataFrame, path: str, order_by=(), fmt: str = "parquet") -> None:
    """Overwrite one small summary table (profiles, accuracy, backtest) as a single sorted file.

    Only for outputs whose size is bounded by players, models or dates; the
    single file is the point of a summary.
    """
    out = df.repartition(1)
    writer = (out.sortWithinPartitions(*order_by) if order_by else out).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
