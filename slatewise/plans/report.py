"""Vendor pages, result pages, multi-source projections and the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slatewise.operators import report as rp
from slatewise.operators import sources_report as sr
from slatewise.sources import pages as pg
from slatewise.sources.tables import read_feed


def vendor_page_projections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor projection of each player from the daily projection page."""
    return pg.vendor_page_projections(read_feed(spark, base_dir, "projection_pages"))


def vendor_page_slates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor page's slate list: name, date and import id."""
    return pg.vendor_page_slates(read_feed(spark, base_dir, "projection_pages"))


def site_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual points and salary per player from the site's daily result pages."""
    return pg.parse_result_pages(read_feed(spark, base_dir, "result_pages"))


def source_projection_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-source projections, one row per player and source."""
    return sr.source_projection_rows(read_feed(spark, base_dir, "source_projections"))


def source_projection_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-source projections, one column per known source."""
    return sr.source_projection_wide(read_feed(spark, base_dir, "source_projections"))


def vendor_line_projections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor's daily projection file as typed rows."""
    return sr.vendor_line_projections(read_feed(spark, base_dir, "vendor_lines"))


def source_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual points beside the vendor's and four other sources' projections."""
    return rp.compare_sources(site_results(spark, base_dir), vendor_line_projections(spark, base_dir),
                              source_projection_wide(spark, base_dir))


def projection_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute, squared and relative error per report row and source."""
    return rp.projection_errors(source_comparison(spark, base_dir))


def source_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, RMSE and actual-to-projected ratio per date and source."""
    return rp.source_scorecard(projection_errors(spark, base_dir))


def weighted_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary-weighted MAE, RMSE and ratio per date and source."""
    return rp.weighted_scorecard(projection_errors(spark, base_dir))


def best_value(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per date, the k players with the most points per 1,000 salary."""
    return rp.best_value(source_comparison(spark, base_dir), k)


def worst_value(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per date, the k players with the fewest points per 1,000 salary."""
    return rp.worst_value(source_comparison(spark, base_dir), k)


def top_hits(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per date and source, the k most accurate projections."""
    return rp.top_hits(projection_errors(spark, base_dir), k)


def top_misses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per date and source, the k worst projections."""
    return rp.top_misses(projection_errors(spark, base_dir), k)
