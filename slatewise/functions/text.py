"""Name and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c: Column | str) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(_c(c), r"\s+", " "))


def flip_name(c: Column | str) -> Column:
    """``Last, First`` to ``First Last``, trimmed.

    Text after a second comma is lost; a name without a comma passes unchanged.
    """
    parts = F.split(_c(c), ",", -1)
    flipped = F.trim(F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0)))
    return F.when(F.size(parts) >= 2, flipped).otherwise(_c(c))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space (NULL if either is NULL)."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def strip_player_id(c: Column | str) -> Column:
    """Drop the last white-space-separated token and join the rest by one space.

    ``Ada Stone (101)`` gives ``Ada Stone``; a single token gives ``''``.
    """
    tokens = F.regexp_extract_all(_c(c), F.lit(r"(\S+)"), 1)
    return F.when(_c(c).isNull(), F.lit(None)).otherwise(
        F.array_join(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), " "))


def slot_dk_id(c: Column | str) -> Column:
    """The integer inside the final parenthesis of a lineup slot value."""
    return F.regexp_extract(_c(c), r"\((\d+)\)\s*$", 1).try_cast("bigint")


def file_stem(c: Column | str) -> Column:
    """File name without folder and extension, URL-decoded.

    ``A.J. Stone.csv`` gives ``A.J. Stone``: only the last dot is an extension.
    """
    name = F.regexp_extract(_c(c), r"([^/]*)$", 1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    return F.url_decode(F.regexp_replace(stem, r"\+", "%2B"))


def short_source_title(title: Column | str, index: Column | str) -> Column:
    """Short heading of a projection table: table 0 keeps one word, table 1 two."""
    title, index = _c(title), _c(index)
    return (F.when(index == 0, F.substring_index(title, " ", 1))
            .when(index == 1, F.substring_index(title, " ", 2))
            .otherwise(title))
