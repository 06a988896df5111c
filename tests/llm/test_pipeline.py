"""The corpus pipeline on a small table."""

import corpus_pipeline


def test_stages_keep_the_columns_and_deal_out_shards(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "shard"]
    rows = out.groupBy("doc_id").agg({"shard": "min", "*": "count"}).collect()
    assert rows and {r["min(shard)"] for r in rows} <= set(range(8)) and max(r["count(1)"] for r in rows) <= 2
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
