"""Feed health jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slatewise.operators import feeds as fd
from slatewise.sources.tables import read_feed


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad feed records with a reason."""
    return fd.feed_rejects(*[read_feed(spark, base_dir, n) for n in (
        "projection_pages", "lobby_snapshots", "result_slates", "slate_summaries",
        "source_projections")])


def missing_feed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game days lacking one of the feeds downstream jobs need."""
    feeds = fd.feed_dates(*[read_feed(spark, base_dir, n) for n in (
        "result_slates", "projection_pages", "result_pages", "vendor_lines", "source_projections")])
    return fd.missing_feed_dates(read_feed(spark, base_dir, "box_scores"), feeds)


def feed_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the vendor file: count, distinct count and most frequent value."""
    return fd.describe_columns(read_feed(spark, base_dir, "vendor_lines"))
