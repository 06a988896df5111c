"""HTML entities are decoded as browsers do."""

import html

from pyspark.sql import functions as F

from slatewise.sources.pages import decode_entities


def test_entities_equal_the_standard_decoding(spark):
    texts = ["O&#39;Neil &amp; Co", "&eacute;&Eacute;&NotEqualTilde;", "&#x1F600; &#128512 &#X41;", "no & entity &nosuch; &", "&ampx &copy2 &lt",
             "&#150;&#0;&#xD800;&#99999999999;", "", "&&amp;&", "&nbsp;a", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_entities(F.col("t")).alias("d")).collect()
    assert {r.t: r.d for r in rows} == {t: t and html.unescape(t).replace("\xa0", " ") for t in texts}
