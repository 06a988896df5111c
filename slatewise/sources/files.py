"""Readers of landed text files: dated CSVs, per-player game logs, the vendor's
headerless file and JSON documents.

Many files are read in one scan; the date or player comes from each file's
name through ``_metadata.file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewise.functions.text import file_stem

VENDOR_CSV_SCHEMA = ("name STRING, salary INT, team STRING, position STRING, opp STRING, "
                     "ceiling DOUBLE, floor DOUBLE, projection DOUBLE")


def _cast(df: DataFrame, schema: StructType | None) -> DataFrame:
    if schema is None:
        return df
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(f"`{field.name}`")
            cols.append(c.try_cast(field.dataType).alias(field.name) if field.dataType.simpleString() != "string"
                        else c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[c for c in df.columns if c.startswith("_file_")])


def read_daily_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headered ``<date>.csv`` files: every column read as text, then cast by name.

    Binding by header name (never by position) ignores a leading unnamed index
    column; ``game_date`` comes from the file name.  Dot-files are skipped.
    """
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("pathGlobFilter", "[!.]*.csv").csv(path))
    df = df.withColumn("_file_stem", file_stem(F.col("_metadata.file_name")))
    out = _cast(df, schema)
    return out.withColumn("game_date", F.try_to_date("_file_stem")).drop("_file_stem")


def read_game_logs(spark: SparkSession, path: str, schema: StructType | None = None,
                   season: str | None = None) -> DataFrame:
    """One CSV per player; the player's name is the file name without its extension."""
    df = (spark.read.option("header", True).option("pathGlobFilter", "[!.]*.csv").csv(path)
          .withColumn("_file_stem", file_stem(F.col("_metadata.file_name"))))
    out = _cast(df, schema).withColumn("name", F.col("_file_stem")).drop("_file_stem")
    return out.withColumn("season", F.lit(season)) if season is not None else out


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """The vendor's headerless eight-column projection file(s), with the date from the name."""
    return (spark.read.schema(VENDOR_CSV_SCHEMA).csv(path)
            .withColumn("game_date", F.try_to_date(file_stem(F.col("_metadata.file_name")))))


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Files holding one top-level JSON array: one row per element."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One JSON object per file, parsed with ``schema`` (e.g. a map of slates)."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(file_stem(F.col("_metadata.file_name")).alias("file_stem"),
                      F.from_json("value", schema).alias("doc"))


def read_box_scores(spark: SparkSession, path: str, season: str | None = None,
                    season_type: str | None = None) -> DataFrame:
    """Landed box-score lines, filtered to a season and season type (pushed to the scan)."""
    df = spark.read.parquet(path)
    if season is not None:
        df = df.where(F.col("season") == season)
    if season_type is not None:
        df = df.where(F.col("season_type") == season_type)
    return df
