"""Multi-source projections and the vendor's daily file as typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.text import full_name

#: Known projection-source titles and their report columns.
SOURCE_TITLES = (
    ("gridline", "Gridline Model Projection"),
    ("five_game", "Five Game Average"),
    ("range_quant", "Range Quant Forecast"),
    ("season_baseline", "Season Average Baseline"),
)
TABLES_USED = 4


def _first_tables():
    return F.slice("playerProjectionTableList", 1, TABLES_USED)


def lists_aligned():
    """True when each of the first four tables has one value per listed player."""
    n = F.size("playerEntryList")
    return F.forall(_first_tables(),
                    lambda t: F.coalesce(F.size(t["playerProjectionList"]), F.lit(-1)) == n)


def source_projection_rows(docs: DataFrame) -> DataFrame:
    """One row per player and source of each aligned document; sources by title."""
    ok = docs.where(lists_aligned())
    tables = ok.select("doc_id", F.col("request_date").alias("game_date"), "playerEntryList",
                       F.explode(_first_tables()).alias("t"))
    rows = tables.select(
        "doc_id", "game_date", F.col("t.title").alias("source"),
        F.posexplode(F.arrays_zip(F.col("playerEntryList").alias("who"),
                                  F.col("t.playerProjectionList").alias("val"))).alias("player_no", "z"))
    return rows.select("doc_id", "game_date", F.col("player_no").cast("int").alias("player_no"),
                       full_name("z.who.firstName", "z.who.lastName").alias("name"), "source",
                       F.col("z.val.value").alias("projection"))


def source_projection_wide(docs: DataFrame) -> DataFrame:
    """One row per player of each aligned document, one column per known source title.

    Each title's table is looked up by position inside the row, so the
    pivot needs no shuffle.
    """
    ok = docs.where(lists_aligned()).withColumn("_tables", _first_tables())
    titles = F.transform("_tables", lambda t: t["title"])
    rows = ok.select("doc_id", F.col("request_date").alias("game_date"), "_tables",
                     titles.alias("_titles"),
                     F.posexplode("playerEntryList").alias("player_no", "who"))
    cols = []
    for column, title in SOURCE_TITLES:
        idx = F.array_position("_titles", F.lit(title)).cast("int")
        table = F.element_at("_tables", F.when(idx > 0, idx).otherwise(F.lit(1)))
        value = F.get(table["playerProjectionList"], F.col("player_no"))["value"]
        cols.append(F.when(idx > 0, value).alias(column))
    return rows.select("doc_id", F.col("player_no").cast("int").alias("player_no"), "game_date",
                       full_name("who.firstName", "who.lastName").alias("name"), *cols)


def unaligned_documents(docs: DataFrame) -> DataFrame:
    return docs.where(~lists_aligned()).select("doc_id", "request_date")


def vendor_line_projections(lines: DataFrame) -> DataFrame:
    """The vendor's daily file as typed rows; exact repeats count once."""
    return (lines.dropDuplicates()
            .select(F.col("request_date").alias("game_date"), "name", "salary", "team", "position",
                    "opp", "ceiling", "floor", "projection"))
