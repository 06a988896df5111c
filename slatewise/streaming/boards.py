"""The draft board: each game day's slates and draftable players, kept from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import lobby as lb
from slatewise.sources.sheets import latest_sheets, parse_draftable_sheets
from slatewise.streaming.common import read_change_log
from slatewise.streaming.tables import DatedTable

SLATES = ("game_date date, snapshot_id long, snapshot_ts timestamp, slate_id long, slate_type string, start_local timestamp_ntz, "
          "games_count int")
BOARD = ("game_date date, snapshot_id long, slate_id long, slate_type string, start_local timestamp_ntz, games_count int, "
         "sheet_id long, dk_id long, name string, position string, salary int, team string, avg_points double")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


class DraftBoard:
    """Tables ``slates`` and ``draftables`` by game date, and a log of the sheets, under one folder."""

    def __init__(self, spark: SparkSession, folder: str, sheet_schema):
        self.spark, self.folder, self.sheet_schema = spark, folder, sheet_schema
        self.slates = DatedTable(spark, f"{folder}/slates", _schema(spark, SLATES))
        self.players = DatedTable(spark, f"{folder}/draftables", _schema(spark, BOARD))

    def read_snapshots(self, batch: DataFrame) -> None:
        """Take over the days for which the batch has a snapshot at least as new as the kept one."""
        new = lb.latest_day_slates(batch).select(*self.slates.schema.fieldNames()).checkpoint()
        order = F.struct("snapshot_ts", "snapshot_id")
        kept = self.slates.rows().groupBy("game_date").agg(F.max(order).alias("kept"))
        best = new.groupBy("game_date").agg(F.max(order).alias("new"))
        days = best.join(kept, "game_date", "left").where("kept is null or new >= kept").select("game_date").checkpoint()
        self.slates.replace(new.join(days, "game_date", "left_semi"), days)
        self.rebuild(days)

    def read_sheets(self, batch: DataFrame) -> None:
        """Rebuild the days whose slates have a sheet in the batch, which is logged already."""
        slates = batch.select("slate_id").distinct()
        self.rebuild(self.slates.rows().join(slates, "slate_id", "left_semi").select("game_date").distinct().checkpoint())

    def rebuild(self, days: DataFrame) -> None:
        """Write the players of the days' slates from each slate's latest sheet; a slate without players keeps a row."""
        slates = self.slates.rows().join(days, "game_date", "left_semi").drop("snapshot_ts")
        sheets = read_change_log(self.spark, f"{self.folder}/sheets", self.sheet_schema)
        sheets = latest_sheets(sheets.join(slates.select("slate_id").distinct(), "slate_id", "left_semi")).dropDuplicates(["sheet_id"])
        players = parse_draftable_sheets(sheets).select("slate_id", *self.players.schema.fieldNames()[6:])
        self.players.replace(slates.join(players, "slate_id", "left").select(*self.players.schema.fieldNames()), days)
