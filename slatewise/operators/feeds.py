"""Feed health: bad records with reasons, game days missing a feed, and a
column profile of the vendor file.

Bad records are reported as rows instead of failing the job, so one broken
file never stops a backfill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.codes import known_slate_type
from slatewise.functions.timefmt import local_date, parse_game_date
from slatewise.operators import lobby as lb
from slatewise.operators import money_lines as ml
from slatewise.operators.results import basketball_result_slates
from slatewise.operators.sources_report import lists_aligned
from slatewise.sources import pages as pg

REJECT_COLUMNS = ("feed", "record_key", "game_date", "reason")


def _reject(df: DataFrame, feed: str, key, game_date, reason: str) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), F.col(key).cast("string").alias("record_key")
                     if isinstance(key, str) else key.cast("string").alias("record_key"),
                     (F.col(game_date) if isinstance(game_date, str) else game_date).alias("game_date"),
                     F.lit(reason).alias("reason"))


def empty_lobby_rejects(lobby: DataFrame) -> DataFrame:
    """Snapshots without contests or without slates, as rejects."""
    return _reject(lb.empty_lobbies(lobby), "lobby_snapshots", "snapshot_id", "game_date", "empty_lobby")


def feed_rejects(projection_pages: DataFrame, lobby: DataFrame, result_slates: DataFrame,
                 summaries: DataFrame, source_projections: DataFrame) -> DataFrame:
    """One row per bad record and reason (repeated source rows give one reject)."""
    pages = pg.with_page_scripts(projection_pages)
    parts = [_reject(pages.where(~F.col("valid")), "projection_pages", "page_id", "request_date",
                     "invalid_page")]
    players = pg.vendor_players(projection_pages).where(F.col("p.import_data").isNull())
    parts.append(_reject(players, "projection_pages", F.col("p.player_name"), "game_date",
                         "null_import_data"))
    snaps = lb.with_game_day(lobby)
    parts.append(empty_lobby_rejects(lobby))
    groups = snaps.select(F.explode("groups").alias("g")).where(~known_slate_type("g.contest_type_id"))
    parts.append(_reject(groups, "lobby_snapshots", F.col("g.id"), local_date("g.starts_at"),
                         "unknown_slate_type"))
    slates = basketball_result_slates(result_slates)
    parts.append(_reject(slates.where(~known_slate_type("slateType")), "result_slates", "siteSlateId",
                         "feed_date", "unknown_slate_type"))
    valid = ml.valid_summaries(summaries).select(F.col("summary_id").alias("_id"))
    parts.append(_reject(slates.join(valid, "_id", "left_anti"), "result_slates", "_id", "feed_date",
                         "no_summary"))
    parts.append(_reject(source_projections.where(~lists_aligned()), "source_projections", "doc_id",
                         "request_date", "unequal_lists"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("feed", "record_key", "reason").agg(F.min("game_date").alias("game_date"))
            .select(*REJECT_COLUMNS))


def missing_feed_dates(box_scores: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """(game_date, feed) for each game day of the box scores lacking that feed.

    ``feeds`` maps a feed name to a DataFrame with a ``game_date`` column.
    """
    days = (box_scores.select(parse_game_date("game_date").alias("game_date"))
            .where(F.col("game_date").isNotNull()).distinct())
    wanted = days.select("game_date", F.explode(F.array(*[F.lit(n) for n in feeds])).alias("feed"))
    present = None
    for name, df in feeds.items():
        part = df.select("game_date", F.lit(name).alias("feed")).distinct()
        present = part if present is None else present.unionByName(part)
    return wanted.join(present, ["game_date", "feed"], "left_anti")


def feed_dates(result_slates: DataFrame, projection_pages: DataFrame, result_pages: DataFrame,
               vendor_lines: DataFrame, source_projections: DataFrame) -> dict[str, DataFrame]:
    """The dated feeds that downstream jobs need, each as a ``game_date`` column."""
    return {
        "result_slates": basketball_result_slates(result_slates).select(F.col("feed_date").alias("game_date")),
        "projection_pages": projection_pages.select(F.col("request_date").alias("game_date")),
        "result_pages": result_pages.select(F.col("request_date").alias("game_date")),
        "vendor_lines": vendor_lines.select(F.col("request_date").alias("game_date")),
        "source_projections": source_projections.select(F.col("request_date").alias("game_date")),
    }


def plain_text(df: DataFrame, name: str) -> Column:
    """A column's values as text, numbers without an exponent."""
    text = F.col(name).cast("string")
    if df.schema[name].dataType.typeName() not in ("double", "float"):
        return text
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def describe_columns(df: DataFrame) -> DataFrame:
    """Per column: non-NULL values, distinct values, most frequent value and its count.

    Every column is read as text; ties for the most frequent value go to the
    smallest text.  Counts per (column, value) aggregate map-side first.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), plain_text(df, c).alias("value"))
        for c in df.columns])).alias("cell")).select("cell.*").where(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top")
    prof = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_distinct"), top)
    allcols = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name STRING")
    return allcols.join(prof, "column_name", "left").select(
        "column_name", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("top.value").alias("top_value"), (-F.col("top.neg")).cast("bigint").alias("top_count"))
