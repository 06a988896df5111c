"""Contest lobby snapshots: game days, slates, contests and contest fill.

A snapshot's game day is the earliest local start date of its slates.  All
per-snapshot work is array arithmetic inside one row (no shuffle); only the
de-duplication of redelivered snapshots and per-contest histories shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.codes import BASKETBALL_NAME, slate_type_name
from slatewise.functions.timefmt import LOCAL_TZ, local_date, to_local_time
from slatewise.sources.sheets import DRAFTABLE_COLUMNS, latest_sheets, parse_draftable_sheets

CONTEST_COLUMNS = ("game_date", "snapshot_id", "snapshot_ts", "contest_id", "slate_id", "name",
                   "start_local", "total_entries", "maximum_entries", "entry_fee", "total_payout")
SLATE_COLUMNS = ("snapshot_id", "snapshot_ts", "game_date", "slate_id", "slate_type",
                 "start_local", "sport", "games_count")


def distinct_snapshots(lobby: DataFrame) -> DataFrame:
    """Redelivered snapshots repeat their row exactly: keep one per snapshot_id."""
    return lobby.dropDuplicates(["snapshot_id"])


def lobby_game_day(groups_col: str = "groups", tz: str = LOCAL_TZ):
    """Earliest local start date among a snapshot's slates (NULL without slates)."""
    return F.array_min(F.transform(F.col(groups_col), lambda g: local_date(g["starts_at"], tz)))


def with_game_day(lobby: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return distinct_snapshots(lobby).withColumn("game_date", lobby_game_day("groups", tz))


def lobby_game_days(lobby: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Game day of every snapshot with at least one slate, with its slate and
    basketball contest counts on that day."""
    snaps = with_game_day(lobby, tz).where(F.col("game_date").isNotNull())

    def on_day(ts):
        return local_date(ts, tz) == F.col("game_date")

    n_slates = F.size(F.filter("groups", lambda g: on_day(g["starts_at"])))
    n_contests = F.size(F.filter("contests", lambda c: (c["sport"] == BASKETBALL_NAME)
                                 & on_day(c["starts_at"])))
    return snaps.select("snapshot_id", "snapshot_ts", "game_date",
                        n_slates.cast("bigint").alias("n_slates"),
                        n_contests.cast("bigint").alias("n_contests"))


def lobby_slates(lobby: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Slates of each snapshot's game day (every sport), with decoded type and local start."""
    snaps = with_game_day(lobby, tz).where(F.col("game_date").isNotNull())
    rows = snaps.select("snapshot_id", "snapshot_ts", "game_date", F.explode("groups").alias("g"))
    rows = rows.withColumn("start_local", to_local_time("g.starts_at", tz))
    return (rows.where(F.to_date("start_local") == F.col("game_date"))
            .select("snapshot_id", "snapshot_ts", "game_date", F.col("g.id").alias("slate_id"),
                    slate_type_name("g.contest_type_id").alias("slate_type"), "start_local",
                    F.col("g.sport").alias("sport"), F.col("g.games_count").alias("games_count")))


def lobby_contests(lobby: DataFrame, tz: str = LOCAL_TZ, with_start: bool = False) -> DataFrame:
    """Basketball contests of each snapshot that start on its game day.

    ``with_start`` keeps the contest's start instant as ``starts_at``.
    """
    snaps = with_game_day(lobby, tz).where(F.col("game_date").isNotNull())
    rows = snaps.select("snapshot_id", "snapshot_ts", "game_date", F.explode("contests").alias("c"))
    rows = rows.where(F.col("c.sport") == BASKETBALL_NAME).withColumn(
        "start_local", to_local_time("c.starts_at", tz))
    cols = [F.col("game_date"), F.col("snapshot_id"), F.col("snapshot_ts"),
            F.col("c.id").alias("contest_id"), F.col("c.draft_group_id").alias("slate_id"),
            F.col("c.name").alias("name"), F.col("start_local"),
            F.col("c.entries.total").alias("total_entries"),
            F.col("c.entries.maximum").alias("maximum_entries"),
            F.col("c.entries.fee").alias("entry_fee"), F.col("c.payout").alias("total_payout")]
    if with_start:
        cols.append(F.col("c.starts_at").alias("starts_at"))
    return rows.where(F.to_date("start_local") == F.col("game_date")).select(*cols)


def contest_directory(contests: DataFrame) -> DataFrame:
    """One row per contest: game day, slate and start instant from its latest snapshot.

    This is the lookup that contest entries join to; it has one row per
    contest, so its size follows the number of contests, not of entries.
    """
    latest = F.max(F.struct("snapshot_ts", "snapshot_id", "game_date", "slate_id", "starts_at")).alias("s")
    return (contests.groupBy("contest_id").agg(latest)
            .select("contest_id", "s.game_date", "s.slate_id", "s.starts_at"))


def contest_fill_latest(lobby: DataFrame) -> DataFrame:
    """Latest state of each basketball contest over all snapshots, with fill rate.

    The contest size is the integer in ``[N Entries]`` of its name.
    """
    rows = (distinct_snapshots(lobby)
            .select("snapshot_id", "snapshot_ts", F.explode("contests").alias("c"))
            .where(F.col("c.sport") == BASKETBALL_NAME))
    latest = F.max(F.struct(
        "snapshot_ts", "snapshot_id", F.col("c.draft_group_id").alias("slate_id"),
        F.col("c.name").alias("name"), F.col("c.entries.total").alias("total_entries"),
        F.col("c.entries.maximum").alias("maximum_entries"),
        F.col("c.entries.fee").alias("entry_fee"), F.col("c.payout").alias("total_payout"))).alias("s")
    agg = rows.groupBy(F.col("c.id").alias("contest_id")).agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        F.count_distinct("snapshot_id").alias("n_snapshots"), latest)
    size = F.regexp_extract("s.name", r"\[(\d+) Entries\]", 1).try_cast("bigint")
    return agg.select(
        "contest_id", "s.slate_id", "s.name", "first_seen", "last_seen", "n_snapshots",
        "s.total_entries", "s.maximum_entries", "s.entry_fee", "s.total_payout",
        F.try_divide(F.col("s.total_entries").cast("double"),
                     F.when(size != 0, size)).alias("fill_rate"))


def winning_snapshots(lobby: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per game day, the snapshot that wins: greatest snapshot_ts, then snapshot_id."""
    snaps = with_game_day(lobby, tz).where(F.col("game_date").isNotNull())
    best = F.max(F.struct("snapshot_ts", "snapshot_id")).alias("w")
    return snaps.groupBy("game_date").agg(best).select("game_date", "w.snapshot_ts", "w.snapshot_id")


def latest_day_contests(lobby: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Contests of each game day's winning snapshot (the batch form of the lobby refresh)."""
    win = winning_snapshots(lobby, tz).select("game_date", "snapshot_id")
    return lobby_contests(lobby, tz).join(win, ["game_date", "snapshot_id"], "left_semi")


def latest_day_slates(lobby: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Slates of each game day's winning snapshot."""
    win = winning_snapshots(lobby, tz).select("game_date", "snapshot_id")
    return lobby_slates(lobby, tz).join(win, ["game_date", "snapshot_id"], "left_semi").select(*SLATE_COLUMNS)


def latest_day_draftables(lobby: DataFrame, sheets: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Draftable players of the slates of each game day's winning snapshot, from each slate's latest sheet.

    Redelivered sheets repeat their row exactly and count once.
    """
    slates = latest_day_slates(lobby, tz).select("game_date", "snapshot_id", "snapshot_ts", "slate_id").distinct()
    latest = latest_sheets(sheets).dropDuplicates(["sheet_id"])
    return parse_draftable_sheets(latest).join(slates, "slate_id").select(
        "game_date", "snapshot_id", "snapshot_ts", *DRAFTABLE_COLUMNS)


def empty_lobbies(lobby: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Snapshots without contests or without slates."""
    snaps = with_game_day(lobby, tz)
    return snaps.where((F.size("contests") == 0) | (F.size("groups") == 0)).select(
        "snapshot_id", "snapshot_ts", "game_date")
