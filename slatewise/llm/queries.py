"""Operators applied to whole tables of a folder, reduced to digest columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.llm import (
    decontaminate, html_extract, jaccard_join, license_scan, line_dedup, minhash_dedup, mixing, pitman_yor, quality_rules,
    secret_scan, shard_tree,
)
from slatewise.llm.text import words


def _read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return decontaminate.leaked_documents(_read(spark, base, "documents"), _read(spark, base, "benchmark"))


def shard_assignment(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard after one more shard is added."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_tree.shard_of(F.col("doc_id"), shard_tree.even_tree(shards)).alias("shard"),
        shard_tree.shard_of(F.col("doc_id"), shard_tree.even_tree(shards + 1)).alias("grown_shard"))
    return shard_tree.with_slots(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = _read(spark, base, "documents").select("doc_id", quality_rules.measures(F.col("text")).alias("m"))
    m, failed = F.col("m"), F.col("failed_rules")
    base_failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return docs.withColumn("failed_rules", quality_rules.failed_rules(m)).select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"), (~base_failed & (F.size(failed) == 0)).alias("kept"), "failed_rules")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = mixing.mixed(_read(spark, base, "documents"), F.size(words(F.col("text"))).cast("long"), F.col("doc_id"))
    m = F.col("mix")
    return docs.select("doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"),
                       (m["size"] * m["copies"]).alias("taken"), "source", m["copies"].alias("copies"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document as spans of characters."""
    found = secret_scan.with_secrets(_read(spark, base, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(secret_scan.written(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.written(F.array_sort(F.concat("known", "random"))).alias("spans"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the table."""
    docs = _read(spark, base, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(docs).select("doc_id", "n_lines", "n_deleted", "text")


def licence_labels(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.licences(_read(spark, base, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Documents joined by a Jaccard similarity of 0.9 over three-word shingles."""
    return jaccard_join.similar_documents(_read(spark, base, "documents"), 3, 90).drop("text_key", "family")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Documents that link at a similarity of 0.85 over three-word shingles, and which of them to keep."""
    return minhash_dedup.near_duplicates(_read(spark, base, "documents"), 3, 85)


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_extract.with_main_text(_read(spark, base, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document; a tenth of them is held out of training."""
    return pitman_yor.scored(_read(spark, base, "documents"))
