"""Matching the names that feeds use to the players of the roster."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Last words of a name that feeds leave out.
SUFFIXES = ("jr", "sr", "ii", "iii", "iv")


@F.pandas_udf(StringType())
def plain_letters(names: pd.Series) -> pd.Series:
    """Lower-case letters, digits and white space of a name, accents removed."""
    def plain(name: str) -> str:
        parts = unicodedata.normalize("NFKD", name)
        return "".join(c for c in parts.lower() if (c.isalpha() or c.isdigit() or c.isspace()) and not unicodedata.category(c).startswith("M"))
    return names.map(plain, na_action="ignore")


def _tidy(name: Column) -> Column:
    return F.trim(F.regexp_replace(name, r"(?U)\s+", " "))


def name_keys(names: DataFrame) -> DataFrame:
    """(level, key) rows of each ``name``: as written, in plain letters, and without a suffix; empty keys match nothing."""
    rows = names.withColumn("_plain", _tidy(plain_letters("name")))
    bare = _tidy(F.regexp_replace("_plain", rf"(^| )({'|'.join(SUFFIXES)})$", ""))
    keys = F.array(*[F.struct(F.lit(i + 1).alias("level"), k.alias("key")) for i, k in enumerate((_tidy(F.col("name")), F.col("_plain"), bare))])
    return rows.select(*names.columns, F.inline(keys)).where("key <> ''")


def player_crosswalk(spellings: DataFrame, roster: DataFrame) -> DataFrame:
    """The player of each (feed, name), at the first level at which any roster name matches.

    ``n_players`` counts the players matching there; a name that several share has no ``player_id``.
    """
    spellings = spellings.where("name is not null").distinct()
    players = name_keys(roster.select("player_id", "name").distinct()).groupBy("level", "key").agg(
        F.count_distinct("player_id").alias("n_players"), F.min("player_id").alias("player_id"))
    # Names are few beside the rows that carry them, and each is matched once for all feeds.
    found = name_keys(spellings.select("name").distinct()).join(players, ["level", "key"]).groupBy("name").agg(
        F.min(F.struct("level", "n_players", "player_id")).alias("m"))
    return spellings.join(found, "name", "left").select(
        "feed", "name", F.col("m.level").alias("level"), F.coalesce("m.n_players", F.lit(0)).alias("n_players"),
        F.when(F.col("m.n_players") == 1, F.col("m.player_id")).alias("player_id"))
