"""Refresh jobs called again on the same folder read what has landed since and give the batch result."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slatewise.operators import gamelog as gl
from slatewise.operators import lobby as lb
from slatewise.plans import entries
from slatewise.plans import slates, streams
from slatewise.streaming import common
from tests.test_entry_shuffles import shuffles
from tests.test_streams import base, same, split_by


def versions(folder):
    """Dates written by each update of a kept table."""
    return [{d for d in os.listdir(f"{folder}/{v}") if d.startswith("game_date=")}
            for v in sorted(os.listdir(folder), key=lambda v: int(v.split("=")[1]))]


class Landing:
    """A folder of feeds in which files arrive over time."""

    def __init__(self, root):
        self.root, self.files = str(root), 0

    def land(self, feed, table):
        os.makedirs(f"{self.root}/{feed}.parquet", exist_ok=True)
        pq.write_table(table, f"{self.root}/{feed}.parquet/{self.files}.parquet")
        self.files += 1


def source(feed):
    return pq.read_table(f"{base()}/{feed}.parquet")


def test_game_log_merges_only_changed_dates(spark, tmp_path):
    landing, folder = Landing(tmp_path / "feeds"), str(tmp_path / "kept")
    landing.land("roster", source("roster"))
    early, late = split_by(source("box_scores"), "fetched_at", 2)
    landing.land("box_scores", late)
    streams.game_log_upsert(spark, landing.root, folder)
    # One line of an early game moves to a day of its own and back; its old day may be left without rows.
    line = early.slice(0, 1).to_pylist()[0]
    landing.land("box_scores", type(early).from_pylist([{**line, "game_date": "JAN 02, 2040"}], early.schema))
    streams.game_log_upsert(spark, landing.root, folder)
    assert versions(f"{folder}/lines")[1] == {"game_date=2040-01-02"}
    landing.land("box_scores", early)
    landing.land("box_scores", late)
    again = streams.game_log_upsert(spark, landing.root, folder)
    box = spark.read.parquet(f"{landing.root}/box_scores.parquet")
    same(gl.game_log(box, spark.read.parquet(f"{landing.root}/roster.parquet")), again)
    streams.game_log_upsert(spark, landing.root, folder)
    assert len(versions(f"{folder}/lines")) == 3


def test_draft_board_follows_the_newest_snapshot_and_sheet(spark, tmp_path):
    landing, folder = Landing(tmp_path / "feeds"), str(tmp_path / "kept")
    old, new = split_by(source("lobby_snapshots"), "snapshot_ts", 2)
    first, second = split_by(source("salary_sheets"), "fetched_at", 2)
    landing.land("lobby_snapshots", new)
    landing.land("salary_sheets", second)
    streams.draft_board_refresh(spark, landing.root, folder)
    landing.land("lobby_snapshots", old)
    landing.land("lobby_snapshots", new.slice(0, 5))
    landing.land("salary_sheets", first)
    board = streams.draft_board_refresh(spark, landing.root, folder)

    lobby = spark.read.parquet(f"{base()}/lobby_snapshots.parquet")
    players = slates.draftables_from_sheets(spark, base())
    days = lb.latest_day_slates(lobby)
    want = days.join(players.drop("game_date", "snapshot_id"), "slate_id", "left").select(*board.columns)
    same(want, board)
    assert board.where(F.col("sheet_id").isNotNull()).count() > 0


def test_money_lines_rewrite_only_dates_of_new_summaries(spark, tmp_path):
    landing, folder = Landing(tmp_path / "feeds"), str(tmp_path / "kept")
    landing.land("result_slates", source("result_slates"))
    landing.land("slate_summaries", source("slate_summaries").slice(1))
    streams.money_line_refresh(spark, landing.root, folder)
    landing.land("slate_summaries", source("slate_summaries").slice(0, 1))
    lines = streams.money_line_refresh(spark, landing.root, folder)
    same(slates.money_lines(spark, base()).select(*lines.columns), lines)
    assert len(versions(f"{folder}/money_lines")[-1]) <= 1


def test_entries_delivered_again_are_kept_once(spark, tmp_path):
    landing, folder = Landing(tmp_path / "feeds"), str(tmp_path / "kept")
    landing.land("lobby_snapshots", source("lobby_snapshots"))
    for _ in range(2):
        landing.land("contest_entries", source("contest_entries"))
        exposure = streams.entry_stream_exposure(spark, landing.root, folder)
    same(entries.lineup_exposure(spark, base()), exposure)
    ids = spark.read.parquet(f"{folder}/contest_entries/log").select("entry_id")
    assert ids.count() == ids.distinct().count()


def test_entries_are_shuffled_whole_only_by_entrant(spark, tmp_path, capsys):
    landing, folder = Landing(tmp_path / "feeds"), str(tmp_path / "kept")
    landing.land("lobby_snapshots", source("lobby_snapshots"))
    landing.land("contest_entries", source("contest_entries"))
    exposure = streams.entry_stream_exposure(spark, landing.root, folder)
    assert shuffles(exposure, capsys) == [["entrant", "game_date"]]


@pytest.mark.parametrize("copied", [0, 100])
def test_copies_within_and_across_batches_are_logged_once(spark, monkeypatch, copied):
    monkeypatch.setattr(common, "COPIED_ROWS", copied)
    rows = lambda *ids: spark.createDataFrame([(i, f"entry {i}") for i in ids], "entry_id long, body string")
    new = common.unlogged(rows(1, 2, 2, 3, 4, 4, None, None), rows(3, 4, 5), ["entry_id"])
    assert sorted((r.entry_id or 0, r.body) for r in new.collect()) == [(0, "entry None"), (1, "entry 1"), (2, "entry 2")]
