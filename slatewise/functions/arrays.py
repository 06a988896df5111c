"""Rows from arrays that are costly to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_once(df: DataFrame, array: Column, name: str) -> DataFrame:
    """One row per non-null element of ``array``, as column ``name``; null and empty arrays give none.

    For a plain ``explode`` Spark infers a filter on the array's size, which computes the array again.
    """
    return df.withColumn(name, F.explode_outer(array)).where(F.col(name).isNotNull())
