"""Salary and points series of players from colon-separated history pages.

A history page lists, per player and date, the points scored on the site and
the salaries three sites charged.  The series job turns each line into one row
per measure, dropping blank or unreadable values per measure, so a player's
salary on one site and their points can be followed over time side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header fields of a history page: the date, the player's name (two spaces in
# the header text) and the measures kept as series.
DATE_FIELD = "Date"
NAME_FIELD = "First  Last"
SERIES = ("DKP", "DK Sal", "FD Sal", "YH Sal")
DATE_FORMAT = "yyyyMMdd"


def salary_history_series(records: DataFrame, names=None, series=SERIES) -> DataFrame:
    """One row per page, player, date and measure with a readable value.

    ``records`` has page_id, line_no and ``fields`` (header field to text), as
    read by :func:`slatewise.sources.pages.history_records`.  ``names``
    optionally restricts the players (exact text).  Columns: page_id, name,
    date, series, value.
    """
    lines = records.select(
        "page_id", "line_no",
        F.col("fields").getItem(NAME_FIELD).alias("name"),
        F.try_to_date(F.trim(F.col("fields").getItem(DATE_FIELD)), DATE_FORMAT).alias("date"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("series"),
                                     F.col("fields").getItem(s).alias("text"))
                            for s in series])).alias("m"))
    if names is not None:
        lines = lines.where(F.col("name").isin(list(names)))
    value = F.col("m.text").try_cast("double")
    return (lines.where(F.col("name").isNotNull() & F.col("date").isNotNull())
            .select("page_id", "name", "date", F.col("m.series").alias("series"), value.alias("value"))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))
