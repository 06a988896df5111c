"""History pages read into salary and points series, on pages the test builds."""

import datetime

from slatewise.operators.history import salary_history_series
from slatewise.sources.pages import history_records

HEADER = "Date:First  Last:DKP:DK Sal:FD Sal:YH Sal:"

# Made-up player lines; odd ones: blank measures, unreadable text, a short
# line, an entity in a name, a bad date, blank lines and a trailing newline.
PAGE = "\n".join([
    "<html><pre>",
    "20310108:Ana Silva:41.25:8500:9100:45:",
    "20310109:Ana Silva::8600::44:",
    "",
    "20310110:Ana Silva:n/a:x::43:",
    "20310110:O&#39;Neil Bo:12.5:3000:",
    "2031-01-11:Bad Date:1:2:3:4:",
    "   ",
    HEADER,
    "</pre>",
])


def series_rows(spark, pages):
    df = salary_history_series(history_records(spark.createDataFrame(pages, "page_id BIGINT, body STRING")))
    assert df.columns == ["page_id", "name", "date", "series", "value"]
    return sorted(tuple(r) for r in df.collect())


def test_series_per_measure(spark):
    d = datetime.date
    got = series_rows(spark, [(1, PAGE)])
    assert got == sorted([
        (1, "Ana Silva", d(2031, 1, 8), "DKP", 41.25), (1, "Ana Silva", d(2031, 1, 8), "DK Sal", 8500.0),
        (1, "Ana Silva", d(2031, 1, 8), "FD Sal", 9100.0), (1, "Ana Silva", d(2031, 1, 8), "YH Sal", 45.0),
        (1, "Ana Silva", d(2031, 1, 9), "DK Sal", 8600.0), (1, "Ana Silva", d(2031, 1, 9), "YH Sal", 44.0),
        (1, "Ana Silva", d(2031, 1, 10), "YH Sal", 43.0),
        (1, "O'Neil Bo", d(2031, 1, 10), "DKP", 12.5), (1, "O'Neil Bo", d(2031, 1, 10), "DK Sal", 3000.0),
    ])


def test_header_only_and_missing_pre_give_nothing(spark):
    assert series_rows(spark, [(2, "<pre>" + HEADER + "</pre>"), (3, "no pre here"), (4, None)]) == []


def test_name_filter(spark):
    df = salary_history_series(history_records(spark.createDataFrame([(1, PAGE)], "page_id BIGINT, body STRING")),
                               names=["O'Neil Bo"])
    assert {r.name for r in df.collect()} == {"O'Neil Bo"}
