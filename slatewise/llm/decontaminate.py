"""Benchmark decontamination: which documents contain which test items.

Short items are searched inside long documents by containment, the share of an item's distinct
five-word shingles that the document has.  Items are partitioned by size; those of one size class
are sketched by the same number of smallest shingle hashes, enough that a document containing the
item at the threshold must hold one of them.  Documents that hold one are verified by exact
containment, so no item is missed and none is reported wrongly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.arrays import explode_once
from slatewise.llm.text import shingle_hashes, small_side, stored, text_key

SHINGLE = 5
THRESHOLD = 0.8


def item_sketches(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per item its distinct ``shingles``, their number ``n`` and its ``sketch``.

    A document that lacks at most ``n - threshold * n`` shingles holds one of any larger number of
    them; the sketch length is that of the largest item of the class (sizes up to a power of two).
    """
    df = items.select("item_id", shingle_hashes(F.col("text"), SHINGLE).alias("shingles"))
    df = df.withColumn("n", F.size("shingles")).where("n > 0")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n"))))
    length = F.floor(largest * (1 - threshold) + 1e-9).cast("int") + 1
    return df.withColumn("sketch", F.slice(F.array_sort("shingles"), F.lit(1), length))


def leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows (text_key, item_id, n_shared, containment) of the texts that contain an item.

    ``text_key`` is the digest of the document's text, one row for all its copies.  Items and
    documents of fewer than five words, empty or null ones among them, match nothing.  Equal items
    are each reported.
    """
    items = stored(item_sketches(items, threshold))
    index = stored(items.select("item_id", "n", F.explode("sketch").alias("shingle")))
    texts = docs.select("text").withColumn("text_key", text_key(F.col("text")))
    found = texts.select("text_key", shingle_hashes(F.col("text"), SHINGLE).alias("s"))
    found = explode_once(found.withColumn("_size", F.size("s")), F.col("s"), "shingle").drop("s")
    candidates = found.join(small_side(index), "shingle").where(F.col("_size") >= F.col("n") * threshold)
    candidates = stored(candidates.select("text_key", "item_id").distinct())

    keys = stored(candidates.select("text_key").distinct())
    suspects = texts.join(small_side(keys), "text_key", "left_semi").dropDuplicates(["text_key"])
    suspects = explode_once(suspects, shingle_hashes(F.col("text"), SHINGLE), "shingle").drop("text")
    full = stored(items.select("item_id", "n", F.explode("shingles").alias("shingle")))
    shared = suspects.join(small_side(full), "shingle").groupBy("text_key", "item_id", "n").agg(
        F.count("*").alias("n_shared"))
    shared = shared.withColumn("containment", F.col("n_shared") / F.col("n"))
    return shared.where(F.col("containment") >= threshold - 1e-9).drop("n")


def leaked_documents(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """A row (doc_id, item_id, n_shared, containment) for each document and item it contains."""
    found = stored(leaks(docs, items, threshold))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return rows.join(small_side(found), "text_key").drop("text_key")


def clean_documents(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    found = stored(leaks(docs, items, threshold).select(F.col("text_key").alias("_key")).distinct())
    return docs.join(small_side(found), text_key(F.col("text")) == F.col("_key"), "left_anti")
