"""Readers of landed files and partition-replacing writers, on files the tests write."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from slatewise.sinks import write_daily, write_summary
from slatewise.sources import files


def test_daily_csv_binds_by_header_and_dates_from_names(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # a leading unnamed index column, as pandas writes it
    with open(os.path.join(folder, "2019-11-08.csv"), "w") as f:
        f.write(",name,proj\n0,Ada Stone,41.5\n1,Bo Reed,x\n")
    with open(os.path.join(folder, ".hidden.csv"), "w") as f:
        f.write("name,proj\nNobody,1\n")
    df = files.read_daily_csv(spark, folder, spark.createDataFrame([], "name STRING, proj DOUBLE").schema)
    rows = sorted(df.collect(), key=lambda r: r["name"])
    assert [(r["name"], r["proj"], r["game_date"]) for r in rows] == [
        ("Ada Stone", 41.5, datetime.date(2019, 11, 8)), ("Bo Reed", None, datetime.date(2019, 11, 8))]


def test_game_logs_name_keeps_inner_dots(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "A.J. Stone.csv"), "w") as f:
        f.write("GAME_DATE,PTS\nAPR 09, 2019,10\n")
    with open(os.path.join(folder, "Empty.csv"), "w") as f:
        f.write("GAME_DATE,PTS\n")
    df = files.read_game_logs(spark, folder, season="2018-19")
    assert [(r["name"], r["season"]) for r in df.collect()] == [("A.J. Stone", "2018-19")]


def test_json_records_and_documents(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "2019-11-08.json"), "w") as f:
        f.write('[{"player_name": "Ada Stone", "import_data": [{"fpts": 41.5}]},\n'
                ' {"player_name": "Bo Reed", "import_data": null}]')
    df = files.read_json_records(spark, folder, "player_name STRING, import_data ARRAY<STRUCT<fpts: DOUBLE>>")
    assert sorted(r["player_name"] for r in df.collect()) == ["Ada Stone", "Bo Reed"]
    docs = files.read_json_documents(spark, folder, "ARRAY<STRUCT<player_name: STRING>>")
    assert docs.select(F.size("doc")).first()[0] == 2


def test_write_daily_replaces_only_its_dates(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="daily-"), "t")
    first = spark.createDataFrame([(datetime.date(2030, 1, 1), "a", 1), (datetime.date(2030, 1, 2), "b", 2)],
                                  "game_date DATE, name STRING, v INT")
    write_daily(first, out)
    rerun = spark.createDataFrame([(datetime.date(2030, 1, 2), "c", 3)], "game_date DATE, name STRING, v INT")
    write_daily(rerun, out)
    got = sorted((str(r["game_date"]), r["name"]) for r in spark.read.parquet(out).collect())
    assert got == [("2030-01-01", "a"), ("2030-01-02", "c")]


def test_write_summary_single_sorted_file(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="summary-"), "s")
    df = spark.createDataFrame([(3,), (1,), (2,)], "v INT")
    write_summary(df, out, order_by=["v"], fmt="csv")
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    assert [r["v"] for r in spark.read.option("header", True).csv(out).collect()] == ["1", "2", "3"]
