"""Small readers, filters and column helpers, with expected rows worked out by hand; all names are made up."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from slatewise.functions import date_keys, settlement_date, short_source_title
from slatewise.functions.arrays import explode_once
from slatewise.operators.gamelog import filter_games, player_averages
from slatewise.sinks import write_raw_json
from slatewise.sources import files

DAY = datetime.date(2031, 1, 8)


def test_vendor_csv_takes_its_date_from_the_file_name(spark):
    folder = tempfile.mkdtemp(prefix="vendor-")
    with open(os.path.join(folder, "2031-01-08.csv"), "w") as f:
        f.write("Ada Stone,7000,AAAA,PG,BBBB,50.5,20,35.25\nBo Reed,0,BBBB,C,AAAA,,,\n")
    with open(os.path.join(folder, "notes.csv"), "w") as f:
        f.write("Cy Hill,5000,AAAA,SG,BBBB,30,10,20\n")
    got = {r["name"]: (r["salary"], r["projection"], r["game_date"]) for r in files.read_vendor_csv(spark, folder).collect()}
    assert got == {"Ada Stone": (7000, 35.25, DAY), "Bo Reed": (0, None, DAY), "Cy Hill": (5000, 20.0, None)}


def test_raw_json_reads_back_by_date(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="raw-"), "t")
    write_raw_json(spark.createDataFrame([(DAY, [("a", 1)])], "game_date DATE, items ARRAY<STRUCT<k: STRING, v: INT>>"), out)
    row = spark.read.json(out).first()
    assert (row["game_date"], row["items"][0]["k"], row["items"][0]["v"]) == (DAY, "a", 1)


def test_games_before_and_on_a_date_and_their_averages(spark):
    log = spark.createDataFrame([("2030-31", 1, datetime.date(2031, 1, d), p) for d, p in ((7, 10.0), (8, 20.0), (9, 60.0))],
                                "season STRING, player_id LONG, game_date DATE, dkp DOUBLE")
    assert [r["dkp"] for r in filter_games(log, on="2031-01-08").collect()] == [20.0]
    got = player_averages(filter_games(log, before="2031-01-09")).first()
    assert (got["games"], got["dkp_mean"], round(got["dkp_sd"], 4)) == (2, 15.0, 7.0711)


def test_dates_and_titles(spark):
    row = spark.createDataFrame([(DAY, "Alpha Beta Gamma")], "d DATE, t STRING").select(
        settlement_date("d", "d").alias("today"), settlement_date("d", F.date_add("d", 3)).alias("past"),
        *[short_source_title("t", F.lit(i)).alias(f"t{i}") for i in range(3)], *[c.alias(n) for n, c in date_keys("d").items()]).first()
    assert tuple(row) == (datetime.date(2031, 1, 7), DAY, "Alpha", "Alpha Beta", "Alpha Beta Gamma", "2031-01-08", 2031, 1, 8, "01/08/2031")


def test_explode_once_drops_empty_and_null_arrays(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "id INT, t STRING")
    rows = explode_once(df, F.split("t", " "), "word")
    assert sorted((r["id"], r["word"]) for r in rows.collect()) == [(1, "a"), (1, "b")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_profiled_numbers_have_no_exponent(spark):
    from slatewise.operators.feeds import describe_columns
    df = spark.createDataFrame([(0.0005, 12345678.5, 2.0, 5)], "a double, b double, c double, d int")
    assert {r.column_name: r.top_value for r in describe_columns(df).collect()} == {"a": "0.0005", "b": "12345678.5", "c": "2.0", "d": "5"}
