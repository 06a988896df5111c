"""Streaming refreshes equal their batch jobs after out-of-order deliveries,
redeliveries and a restart from the checkpoint."""

import datetime
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from slatewise.operators import gamelog as gl
from slatewise.operators import lobby as lb
from slatewise.plans import slates as slate_plans
from slatewise.plans import streams
from slatewise.sources.tables import feed_path
from slatewise.streaming.common import feed_stream, read_change_log, start_change_log
from tests.compare import spark_rows


def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def split_by(table, column, parts):
    """Split an Arrow table into ``parts`` slices ordered by ``column``."""
    order = pc.sort_indices(table, sort_keys=[(column, "ascending")])
    table = table.take(order)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def land(folder, name, table):
    pq.write_table(table, os.path.join(folder, name))


def same(df_a, df_b):
    _, a = spark_rows(df_a)
    _, b = spark_rows(df_b.select(*df_a.columns))
    assert sorted(a, key=_key) == sorted(b, key=_key)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


class Feed:
    """A landing folder whose files are logged one per micro-batch, over several runs."""

    def __init__(self, spark, schema, keys=None):
        self.spark, self.schema, self.keys, self.files = spark, schema, keys, 0
        self.landing, self.folder = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="log-")

    def deliver(self, *tables):
        for table in tables:
            land(self.landing, f"{self.files}.parquet", table)
            self.files += 1
        stream = feed_stream(self.spark, self.landing, self.schema, 1)
        start_change_log(stream, self.folder, self.keys).awaitTermination()

    def rows(self):
        return read_change_log(self.spark, self.folder, self.schema)


def test_game_log_upsert_restart(spark):
    src = pq.read_table(feed_path(base(), "box_scores"))
    first, second, third = split_by(src, "fetched_at", 3)
    box = spark.read.parquet(feed_path(base(), "box_scores"))
    roster = spark.read.parquet(feed_path(base(), "roster"))
    feed = Feed(spark, box.schema)
    assert feed.rows().count() == 0
    feed.deliver(third, first)                 # late corrections land first
    feed.deliver(second, first)                # a redelivery
    same(gl.game_log(box, roster), gl.game_log(feed.rows(), roster))


def test_game_log_correction_moves_the_date_and_names_come_late(spark):
    src = pq.read_table(feed_path(base(), "box_scores"))
    line = src.slice(0, 1).to_pylist()[0]
    moved = {**line, "game_date": "JAN 02, 2031", "fetched_at": line["fetched_at"] + datetime.timedelta(days=400)}
    feed = Feed(spark, spark.read.parquet(feed_path(base(), "box_scores")).schema)
    feed.deliver(src.slice(0, 1))
    listing = "player_id long, season string, name string, team string, position string, listed_at timestamp"
    assert gl.game_log(feed.rows(), spark.createDataFrame([], listing)).count() == 0
    feed.deliver(type(src).from_pylist([moved], src.schema))
    # The player is listed only after both lines have been read.
    roster = spark.createDataFrame([(line["player_id"], line["season"], "Ada Stone", "AAAA", "C", line["fetched_at"])], listing)
    assert [(r.name, r.game_date) for r in gl.game_log(feed.rows(), roster).collect()] == [("Ada Stone", datetime.date(2031, 1, 2))]


def test_lobby_refresh_out_of_order(spark):
    src = pq.read_table(feed_path(base(), "lobby_snapshots"))
    early, late = split_by(src, "landed_at", 2)
    lobby = spark.read.parquet(feed_path(base(), "lobby_snapshots"))
    feed = Feed(spark, lobby.schema, ["snapshot_id"])
    feed.deliver(late)                         # newer snapshots arrive first
    feed.deliver(early, late)                  # a redelivery
    same(lb.latest_day_contests(lobby), lb.latest_day_contests(feed.rows()))


def test_lobby_refresh_keeps_slates_draftables_and_rejects(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "job_folder", lambda *_: str(tmp_path))
    contests = streams.lobby_refresh(spark, base())
    lobby = spark.read.parquet(feed_path(base(), "lobby_snapshots"))
    same(lb.latest_day_contests(lobby), contests)
    newest = {}
    for r in lb.lobby_game_days(lobby).collect():
        newest[r.game_date] = max(newest.get(r.game_date, (r.snapshot_ts, r.snapshot_id)), (r.snapshot_ts, r.snapshot_id))
    winners = [i for _, i in newest.values()]
    slates = lb.lobby_slates(lobby).where(F.col("snapshot_id").isin(winners))
    same(slates, spark.read.parquet(f"{tmp_path}/slates"))
    days = slates.select("slate_id", "game_date", "snapshot_id", "snapshot_ts").distinct()
    players = slate_plans.draftables_from_sheets(spark, base()).join(days, "slate_id")
    assert players.count() > 0
    same(players, spark.read.parquet(f"{tmp_path}/draftables"))
    empty = lobby.where((F.size("contests") == 0) | (F.size("groups") == 0)).select(F.col("snapshot_id").cast("string")).distinct()
    same(empty, spark.read.parquet(f"{tmp_path}/rejects").select(F.col("record_key").alias("snapshot_id")))
