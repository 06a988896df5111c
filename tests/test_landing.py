"""Landed files and the archive of settled slates."""

import datetime
import json

import pytest

from slatewise.plans import landing
from slatewise.plans.slates import money_lines

HEADER = "player_id,game_id,game_date,matchup,wl,min," + ",".join(landing.BOX_SCORE_COUNTS) + ",fetched_at"


def test_files_load_with_quoted_text_and_misnamed_ones_aside(spark, tmp_path):
    vendor, box, out = tmp_path / "vendor", tmp_path / "box" / "season=2030-31" / "season_type=Playoffs", str(tmp_path / "out")
    vendor.mkdir()
    box.mkdir(parents=True)
    (vendor / "2031-01-02.csv").write_text('"Ray ""Jet"" Löw, Jr",5000,AAAA,C,BBBB,30.5,10,20.25\n" Two\nLines ",,AAAA,C,BBBB,3,1,\n"",0,AAAA,C,BBBB,3,1,2\n')
    (vendor / "notes.csv").write_text("Ann,1,A,C,B,1,1,1\n")
    row = ",".join(["2"] * len(landing.BOX_SCORE_COUNTS))
    (box / "a.csv").write_text(f"{HEADER}\n7,1,\"JAN 02, 2031\",A @ B,W,12.5,{row},2031-01-03T00:00:00.000Z\n7,2,soon,A @ B,W,,{row},2031-01-03T00:00:00.000Z\n")
    got = landing.load_landed_files(spark, str(vendor), str(tmp_path / "box"), out)
    day = datetime.date(2031, 1, 2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("vendor_lines", day, 3, 2, 22.25), ("box_scores", day, 1, 1, 2.0), ("box_scores", None, 1, 1, 2.0)], key=str)
    names = {r.name for r in spark.read.parquet(f"{out}/vendor_lines").collect()}
    assert names - {None, ""} == {'Ray "Jet" Löw, Jr', " Two\nLines "}
    assert [r.file for r in spark.read.parquet(f"{out}/misnamed").collect()] == ["notes.csv"]


def test_archive_replaces_one_day(spark, sf001, tmp_path):
    folder = str(tmp_path / "archive")
    whole = {r.result_id: r for r in landing.settled_slate_archive(spark, sf001, folder=folder).collect()}
    lines = {r.result_id: r for r in money_lines(spark, sf001).collect()}
    assert whole.keys() == lines.keys()
    for key, row in whole.items():
        assert row.has_summary == lines[key].has_summary and (row.gpp_avg or 0) == pytest.approx(lines[key].gpp_avg)
        assert row.n_projected <= row.n_players and (row.has_summary or row.gpp_avg is None)
    date = sorted(r.game_date for r in whole.values())[3]
    files = {p: p.read_text() for p in (tmp_path / "archive").glob("game_date=*/part-*") if p.stat().st_size}
    today = str(date + datetime.timedelta(days=1))
    again = landing.settled_slate_archive(spark, sf001, date=today, today=today, folder=folder).collect()
    assert {r.result_id: r for r in again} == whole
    assert {p.parent.name for p in files if not p.exists()} == {f"game_date={date}"}
    assert all("summary" in r or not whole[r["_id"]].has_summary for t in files.values() for r in map(json.loads, t.splitlines()))
