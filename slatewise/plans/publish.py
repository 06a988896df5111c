"""Jobs that write their tables: the dated, partition-replacing outputs and the
small summaries.  Each validates its parameters before any write."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import entries as en
from slatewise.operators import projections as pj
from slatewise.plans import entries, feeds, lineups, report, season, slates, streams
from slatewise.session import job_folder
from slatewise.sinks import write_daily, write_game_logs, write_summary
from slatewise.sources.tables import read_feed
from slatewise.streaming.tables import DatedTable

#: Tables that a season's publication consists of; the two kept by streams come beside them.
PUBLISHED = {
    "game_log": season.game_log,
    "money_lines": slates.money_lines,
    "slate_players": season.slate_players,
    "site_results": report.site_results,
    "vendor_page_projections": report.vendor_page_projections,
    "vendor_line_projections": report.vendor_line_projections,
    "source_projection_rows": report.source_projection_rows,
    "daily_results": season.daily_results,
}
KEPT_BY_STREAMS = {"lobby_refresh": streams.lobby_refresh, "draft_board_refresh": streams.draft_board_refresh}


def _within(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of the dates [start, end); without bounds all rows, also those without a date."""
    if start is not None:
        df = df.where(F.col("game_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("game_date") < F.lit(str(end)).cast("date"))
    return df


def season_publish(spark: SparkSession, base_dir: str, start=None, end=None, folder: str | None = None) -> DataFrame:
    """Publish every landed feed as its table, and return how many rows each table has per game date.

    The tables lie in ``folder/tables`` by name, with bad records in ``feed_rejects``.  Called again with the same
    folder, the job replaces the dates of [start, end) in every table, also dates that have no rows any more, and
    leaves all others as they are; what the streams have read before isn't read again.
    """
    folder = folder or job_folder(spark, "season_publish")
    found = {name: job(spark, base_dir) for name, job in PUBLISHED.items()}
    found |= {name: job(spark, base_dir, f"{folder}/streams/{name}") for name, job in KEPT_BY_STREAMS.items()}
    counts = []
    for name, rows in [*found.items(), ("feed_rejects", feeds.feed_rejects(spark, base_dir))]:
        table = published_table(spark, folder, name, rows)
        table.replace(_within(rows, start, end), _within(table.rows(), start, end))
        if name != "feed_rejects":
            counts.append(_within(table.rows(), start, end).groupBy("game_date").agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("table_name"), "game_date", "n_rows"))
    return reduce(DataFrame.unionByName, counts)


def published_table(spark: SparkSession, folder: str, name: str, like: DataFrame) -> DatedTable:
    """A table that ``season_publish`` has written, with the columns of ``like``."""
    return DatedTable(spark, f"{folder}/tables/{name}", like.schema)


def publish_game_log(spark: SparkSession, base_dir: str, out: str, start=None, end=None) -> None:
    """Write the scored game log by season, season type and date; a rerun of a
    date range [start, end) replaces only those dates."""
    write_game_logs(_within(season.game_log(spark, base_dir), start, end), out)


def publish_projections(spark: SparkSession, base_dir: str, out: str, start=None, end=None,
                        models=season.DEFAULT_MODELS) -> None:
    """Write projections by model and date, replacing only those partitions.

    Unknown model names raise before anything is written.
    """
    for m in models:
        pj.parse_model(m)
    df = season.projection_backfill(spark, base_dir, start, end, models)
    write_daily(df, out, extra_partitions=("model",))


def publish_daily_results(spark: SparkSession, base_dir: str, out: str) -> None:
    """Write each day's results by date."""
    write_daily(season.daily_results(spark, base_dir), out)


def publish_slate_projections(spark: SparkSession, base_dir: str, out: str) -> None:
    """Write the result slates' players by date as the slate projections table."""
    write_daily(season.slate_players(spark, base_dir), out)


def publish_accuracy(spark: SparkSession, base_dir: str, out: str, models=season.DEFAULT_MODELS) -> None:
    """Overwrite the accuracy summary sorted by model and date."""
    write_summary(season.daily_accuracy(spark, base_dir, models=models), out, ["model", "game_date"])


def publish_profiles(spark: SparkSession, base_dir: str, out: str) -> None:
    """Overwrite the player profile summary."""
    write_summary(season.player_profiles(spark, base_dir), out, ["season", "player_id"])


def publish_money_lines(spark: SparkSession, base_dir: str, out: str, rejects_out: str) -> None:
    """Write the money lines of all dates, and the slates without a valid summary as rejects.

    Both tables are replaced whole: a slate whose summary has arrived is no longer a reject."""
    lines = slates.money_lines(spark, base_dir)
    write_daily(lines, out, whole=True)
    rejects = lines.where(~F.col("has_summary")).select(
        F.lit("result_slates").alias("feed"), F.col("result_id").alias("record_key"), "game_date",
        F.lit("no_summary").alias("reason"))
    write_daily(rejects, rejects_out, whole=True)


def publish_backtest(spark: SparkSession, base_dir: str, out: str, top_k: int = lineups.BACKTEST_TOP_K) -> None:
    """Overwrite the backtest summary."""
    write_summary(lineups.lineup_backtest(spark, base_dir, top_k), out, ["model", "game_date", "slate_id"])


def publish_entry_audit(spark: SparkSession, base_dir: str, quarantine_out: str, valid_out: str) -> None:
    """Write invalid entries with reasons to a quarantine table and pass valid entries on unchanged."""
    audit = entries.lineup_validity_audit(spark, base_dir)
    audit.write.mode("overwrite").parquet(quarantine_out)
    quarantined = spark.read.parquet(quarantine_out)
    en.valid_entries(read_feed(spark, base_dir, "contest_entries"), quarantined).write.mode("overwrite").parquet(valid_out)
