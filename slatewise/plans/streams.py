"""Streaming refresh jobs run to completion over the landed feeds.

Each job reads its feeds as file streams (every file present is one delivery), processes everything
available, stops, and returns the current table.  Its tables, logs and stream checkpoints live in ``folder``:
called again with the same one, a job reads only what has landed since.  Without it a job starts anew, in a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.timefmt import parse_game_date
from slatewise.operators import entries as en
from slatewise.operators import feeds as fd
from slatewise.operators import gamelog as gl
from slatewise.operators import lobby as lb
from slatewise.operators import money_lines as ml
from slatewise.plans.entries import contest_directory
from slatewise.session import ensure_rdd_checkpoint_dir, job_folder
from slatewise.sinks import write_daily
from slatewise.sources.tables import feed_path, read_feed
from slatewise.streaming.boards import DraftBoard
from slatewise.streaming.common import feed_stream, lookup, read_change_log, start_change_log
from slatewise.streaming.tables import DatedTable, keep

MONEY_LINE_COLUMNS = ("result_id", "game_date", "slate_id", "slate_type", "gpp_avg", "cash_avg", "has_summary")


def feed_glob(base_dir: str, name: str) -> str:
    """A glob matching the landed files of one feed (a file stream needs a folder or glob)."""
    path = feed_path(base_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def logged_feed(spark: SparkSession, base_dir: str, name: str, folder: str, keys=None, once: bool = False) -> DataFrame:
    """Log everything available of a feed and return the logged rows."""
    schema = read_feed(spark, base_dir, name).schema
    start_change_log(feed_stream(spark, feed_glob(base_dir, name), schema), f"{folder}/{name}", keys, once=once).awaitTermination()
    return read_change_log(spark, f"{folder}/{name}", schema)


def game_log_upsert(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The scored game log maintained from the box-score stream.

    The table keeps the current line of every player and game.  A batch is merged into the dates that it
    has lines for or that hold an earlier line of the same games; all other dates stay as they are.
    """
    folder = folder or job_folder(spark, "game_log_upsert")
    feed = read_feed(spark, base_dir, "box_scores")
    with_day = lambda lines: lines.withColumn("line_date", F.col("game_date")).withColumn("game_date", parse_game_date("game_date"))
    as_fed = lambda lines: lines.withColumn("game_date", F.col("line_date")).drop("line_date")
    table = DatedTable(spark, f"{folder}/lines", with_day(gl.current_lines(feed)).schema)

    def merge(batch: DataFrame) -> None:
        new = with_day(gl.current_lines(batch)).checkpoint()
        kept = table.rows()
        held = kept.select("player_id", "game_id", "game_date").join(new.select("player_id", "game_id"), ["player_id", "game_id"], "left_semi")
        days = new.select("game_date").union(held.select("game_date")).distinct().checkpoint()
        kept = kept.join(days, F.struct(kept["game_date"]).eqNullSafe(F.struct(days["game_date"])), "left_semi")
        table.replace(with_day(gl.current_lines(as_fed(kept.unionByName(new)))), days)

    keep(feed_stream(spark, feed_glob(base_dir, "box_scores"), feed.schema), f"{folder}/checkpoint", merge)
    return gl.game_log(as_fed(table.rows()), read_feed(spark, base_dir, "roster"))


def draft_board_refresh(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Slates of each game day's newest lobby snapshot with their draftable players, one row each.

    Snapshots and salary sheets are two streams; each updates only the days that it changes.
    """
    folder = folder or job_folder(spark, "draft_board_refresh")
    ensure_rdd_checkpoint_dir(spark)
    sheets = read_feed(spark, base_dir, "salary_sheets").schema
    board = DraftBoard(spark, folder, sheets)
    lobby = feed_stream(spark, feed_glob(base_dir, "lobby_snapshots"), read_feed(spark, base_dir, "lobby_snapshots").schema)
    keep(lobby, f"{folder}/snapshots", board.read_snapshots)
    start_change_log(feed_stream(spark, feed_glob(base_dir, "salary_sheets"), sheets), f"{folder}/sheets", ["sheet_id"],
                     then=board.read_sheets).awaitTermination()
    return board.players.rows()


def lobby_refresh(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Contests of each game day's newest lobby snapshot, maintained from the snapshot stream.

    The job's folder gets four tables by game date: ``contests``, ``slates`` and ``draftables`` of the
    newest snapshots, and ``rejects``, the snapshots without contests or slates.
    """
    folder = folder or job_folder(spark, "lobby_refresh")
    lobby = logged_feed(spark, base_dir, "lobby_snapshots", folder, ["snapshot_id"])
    sheets = logged_feed(spark, base_dir, "salary_sheets", folder, ["sheet_id"])
    contests = lb.latest_day_contests(lobby)
    write_daily(contests, f"{folder}/contests", whole=True)
    write_daily(lb.latest_day_slates(lobby), f"{folder}/slates", whole=True)
    write_daily(lb.latest_day_draftables(lobby, sheets), f"{folder}/draftables", whole=True)
    write_daily(fd.empty_lobby_rejects(lobby), f"{folder}/rejects", whole=True)
    return spark.read.schema(contests.schema).parquet(f"{folder}/contests").select(*lb.CONTEST_COLUMNS)


def money_line_refresh(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The money-line table maintained from the result-slate and summary streams.

    A batch rewrites the dates of its slates, or of the slates that its summaries belong to, and no others.
    """
    folder = folder or job_folder(spark, "money_line_refresh")
    ensure_rdd_checkpoint_dir(spark)
    feeds = {name: read_feed(spark, base_dir, name).schema for name in ("result_slates", "slate_summaries")}
    logged = lambda name: read_change_log(spark, f"{folder}/{name}", feeds[name])
    empty = ml.money_lines(*[spark.createDataFrame([], schema) for schema in feeds.values()])
    table = DatedTable(spark, f"{folder}/money_lines", empty.select(*MONEY_LINE_COLUMNS).schema)

    def rebuild(slates: DataFrame) -> None:
        days = slates.select(F.col("feed_date").alias("game_date")).distinct().checkpoint()
        kept = logged("result_slates").join(days, F.col("feed_date") == F.col("game_date"), "left_semi")
        wanted = logged("slate_summaries").join(kept, F.col("summary_id") == F.col("_id"), "left_semi")
        table.replace(ml.money_lines(kept, wanted).select(*MONEY_LINE_COLUMNS), days)

    updates = {"result_slates": rebuild, "slate_summaries": lambda batch: rebuild(
        logged("result_slates").join(batch, F.col("_id") == F.col("summary_id"), "left_semi"))}
    for name, schema in feeds.items():
        start_change_log(feed_stream(spark, feed_glob(base_dir, name), schema), f"{folder}/{name}", then=updates[name]).awaitTermination()
    return table.rows()


def entry_stream_exposure(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Lineup exposure maintained from the contest-entry stream.

    The log has every entry once, so all that its rows need before they are counted is their contest's game day.
    """
    entries = logged_feed(spark, base_dir, "contest_entries", folder or job_folder(spark, "entry_stream_exposure"), ["entry_id"], once=True)
    days = lookup(contest_directory(spark, base_dir).select("contest_id", "game_date"))
    return en.exposure_from_entries(entries.join(days, "contest_id"))
