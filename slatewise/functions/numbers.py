"""Numeric parsing and value metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str, type_name: str = "double") -> Column:
    """Text to a number; unparsable text is NULL.

    Whole numbers written with decimals are integers too (``'7500.0'`` reads as 7500); digits
    alone are never read as DOUBLE, which would change long ids.
    """
    c = _c(c)
    if type_name in ("double", "float"):
        return F.trim(c).try_cast(type_name)
    as_double = F.trim(c).try_cast("double")
    whole = F.when(as_double == F.floor(as_double), as_double.try_cast(type_name))
    return F.when(F.trim(c).rlike(r"^[+-]?[0-9]+$"), F.trim(c).try_cast(type_name)).otherwise(whole)


def points_per_thousand(points: Column | str, salary: Column | str) -> Column:
    """Points per 1,000 of salary; NULL for a zero or NULL salary."""
    return F.try_divide(_c(points), _c(salary)) * F.lit(1000.0)
