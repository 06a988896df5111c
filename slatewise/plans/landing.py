"""Jobs around stored files: loading everything that landed, and the archive of settled slates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.text import file_stem
from slatewise.functions.timefmt import parse_game_date, settlement_date
from slatewise.operators.money_lines import valid_summaries
from slatewise.operators.results import basketball_result_slates
from slatewise.session import job_folder
from slatewise.sinks import write_raw_json
from slatewise.sources.files import VENDOR_CSV_SCHEMA
from slatewise.sources.tables import read_feed

BOX_SCORE_COUNTS = ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "plus_minus")
BOX_SCORE_SCHEMA = ("player_id LONG, game_id LONG, game_date STRING, matchup STRING, wl STRING, min DOUBLE, "
                    + ", ".join(f"{c} INT" for c in BOX_SCORE_COUNTS) + ", fetched_at TIMESTAMP, season STRING, season_type STRING")


def _arrivals(rows: DataFrame, feed: str, player, total: str) -> DataFrame:
    return rows.groupBy("game_date").agg(F.count("*").alias("n_rows"), F.count_distinct(player).alias("n_players"),
                                         F.sum(total).cast("double").alias("total")).select(F.lit(feed).alias("feed"), "*")


def load_landed_files(spark: SparkSession, vendor_files: str, box_score_files: str, folder: str) -> DataFrame:
    """Load all landed vendor and box-score files; returns what arrived for each feed and game day.

    ``vendor_files`` holds headerless files named by their date, ``box_score_files`` files with a header under
    ``season=`` and ``season_type=`` folders.  ``folder`` gets both feeds as typed tables, ``vendor_lines`` and
    ``box_scores``, and ``misnamed``, the lines of vendor files whose names are no date.  Quoted text of the
    vendor may hold line breaks, so each of its daily files is read by one task.
    """
    quoted = {"quote": '"', "escape": '"'}
    vendor = spark.read.schema(VENDOR_CSV_SCHEMA).options(multiLine=True, recursiveFileLookup=True, **quoted).csv(vendor_files)
    vendor = vendor.withColumn("file", F.col("_metadata.file_name")).withColumn("game_date", F.try_to_date(file_stem("file"), "yyyy-MM-dd"))
    vendor.where("game_date is null").write.mode("overwrite").parquet(f"{folder}/misnamed")
    vendor.where("game_date is not null").drop("file").write.mode("overwrite").parquet(f"{folder}/vendor_lines")
    header = spark.read.schema(BOX_SCORE_SCHEMA).options(header=True, enforceSchema=False, **quoted).csv(box_score_files)
    header.write.mode("overwrite").parquet(f"{folder}/box_scores")

    lines = spark.read.parquet(f"{folder}/vendor_lines")
    scores = spark.read.parquet(f"{folder}/box_scores").withColumn("game_date", parse_game_date("game_date"))
    return _arrivals(lines, "vendor_lines", F.nullif("name", F.lit("")), "projection").unionByName(
        _arrivals(scores, "box_scores", F.col("player_id"), "pts"))


def settled_slate_archive(spark: SparkSession, base_dir: str, date: str | None = None, today: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Archive basketball result slates as JSON records by game date, each with its money-line summary inside.

    Without ``date`` all days are archived; ``date`` equal to ``today`` means the day before.  Archiving a day
    again replaces it and leaves the others.  Returns one row per archived record, read back from ``folder``.
    """
    folder = folder or job_folder(spark, "settled_slate_archive")
    slates = basketball_result_slates(read_feed(spark, base_dir, "result_slates")).dropDuplicates(["_id"])
    if date is not None:
        day = settlement_date(F.lit(date).cast("date"), F.lit(today).cast("date")) if today else F.lit(date).cast("date")
        slates = slates.where(F.col("feed_date") == day)
    summary = valid_summaries(read_feed(spark, base_dir, "slate_summaries")).select(
        F.col("summary_id").alias("_id"), F.struct(F.col("gpp").alias("gppAverage"), F.col("cash").alias("cashAverage")).alias("summary"))
    records = slates.join(summary, "_id", "left").withColumn("game_date", F.col("feed_date"))
    write_raw_json(records, folder)

    kept = spark.read.schema(records.schema).json(folder)
    return kept.select(
        F.col("_id").alias("result_id"), "game_date", F.col("siteSlateId").cast("long").alias("slate_id"),
        F.size("slatePlayers").alias("n_players"), F.size(F.filter("slatePlayers", lambda p: p["projectedFpts"].isNotNull())).alias("n_projected"),
        F.col("summary").isNotNull().alias("has_summary"), F.col("summary.gppAverage").alias("gpp_avg"), F.col("summary.cashAverage").alias("cash_avg"))
