"""Text that feeds spell in unexpected ways; all values are made up for the test."""

import datetime

from pyspark.sql import functions as F

from slatewise.functions import to_number
from slatewise.sources.pages import decode_entities, vendor_page_slates


def test_long_ids_and_decimals_are_read_exactly(spark):
    texts = ["9007199254740993", "7500.0", " 12 ", "1.5", "x", "", None, "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_number("t", "bigint")).collect()]
    assert got == [9007199254740993, 7500, 12, None, None, None, None, 1000]


def test_all_entities_are_decoded(spark):
    df = spark.createDataFrame([("Jos&#233; &eacute;&#x27;&amp;&nbsp;x",), (None,)], "t string")
    assert [r[0] for r in df.select(decode_entities(F.col("t"))).collect()] == ["Jos\u00e9 \u00e9'& x", None]


def test_a_date_that_is_none_is_null(spark):
    page = ("<section class=\"pag bdy\"><script></script><script>\n\n\n\n"
            "slates: {\"Main\": {\"date\": \"TBD\", \"importId\": \"7\"}, \"All Games\": {\"date\": \"2031-01-02\"}},\n"
            "</script><script></script></section>")
    rows = vendor_page_slates(spark.createDataFrame([(1, page)], "page_id long, body string")).collect()
    assert sorted((r.slate_name, r.slate_date, r.import_id) for r in rows) == [
        ("All Games", datetime.date(2031, 1, 2), 0), ("Main", None, 7)]
