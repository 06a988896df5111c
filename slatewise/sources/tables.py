"""Landed feed tables: one Parquet dataset per feed under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The raw feeds the jobs read.
FEEDS = (
    "roster", "box_scores", "lobby_snapshots", "salary_sheets", "result_slates",
    "slate_summaries", "projection_pages", "source_projections", "result_pages",
    "vendor_lines", "contest_entries",
)


def feed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed feed.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(feed_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, base_dir, n) for n in names]
