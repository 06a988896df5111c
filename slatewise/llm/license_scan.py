"""Licences in texts, by diagonal voting of word bigrams.

All bigrams of all texts are joined with the positions they have in the licence templates.  A match
at text position d and template position t votes for diagonal d - t.  A template that stands in
a text word for word gets all its votes on one diagonal; inserted or missing words spread them
over neighbouring diagonals, which are merged, within a bounded drift, before the template's coverage is verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatewise.llm.text import small_side, stored, text_key
from slatewise.llm.wordhash import PUNCTUATION, Words, lists, map_blocks

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of licence notices, and the label; found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance "
    "with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
}

#: Most words that a merged diagonal lies from the one it is merged with, and the least share of a notice's bigrams.
DRIFT, COVERAGE = 4, 0.6


def template_index(spark: SparkSession) -> DataFrame:
    """(gram, template, at, grams, label, phrase): each template's bigrams and their positions."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        grams, at = Words(pa.array([text]), PUNCTUATION).shingles(2)
        rows += [(int(g), number, int(a), len(grams), label, text in PHRASES) for g, a in zip(grams.view(np.int64), at)]
    return spark.createDataFrame(rows, "gram long, template int, at int, grams int, label string, phrase boolean")


def _grams(block: pa.RecordBatch) -> dict:
    words = Words(block["text"], PUNCTUATION)
    grams, at = words.shingles(2)
    ends = np.searchsorted(at, words.first)
    return {"text_key": block["text_key"], "grams": lists(grams, ends)}


def _word_counts(block: pa.RecordBatch) -> dict:
    return {"doc_id": block["doc_id"], "text_key": block["text_key"],
            "n_words": pa.array(np.diff(Words(block["text"], PUNCTUATION).first), pa.int64())}


def licence_spans(texts: DataFrame) -> DataFrame:
    """Spans (text_key, label, phrase, start, coverage) in texts with columns text_key and text.

    ``start`` is the word at which the template begins.  Phrases count only word for word.
    """
    found = map_blocks(texts.select("text_key", "text"), "text_key string, grams array<bigint>", _grams)
    found = found.select("text_key", F.posexplode("grams").alias("place", "gram"))
    votes = found.join(F.broadcast(template_index(texts.sparkSession)), "gram")
    template = ("text_key", "template", "grams", "label", "phrase")
    lines = votes.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("ats"))
    phrases = lines.where(F.col("phrase") & (F.size("ats") == F.col("grams"))).select(
        "text_key", "label", "phrase", F.col("diagonal").alias("start"), F.lit(1.0).alias("coverage"))

    # Each diagonal is merged with its neighbours.  All votes of a span lie within the drift of one diagonal, so
    # the template's words stand there in their order and over about the template's length.
    order = Window.partitionBy("text_key", "template").orderBy("diagonal")
    near = F.flatten(F.collect_list("ats").over(order.rangeBetween(-DRIFT, DRIFT)))
    notices = lines.where(~F.col("phrase")).withColumn("coverage", F.size(F.array_distinct(near)) / F.col("grams"))
    notices = notices.where(F.col("coverage") >= COVERAGE)
    breaks = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    notices = notices.withColumn("_new", breaks.cast("int")).withColumn("_group", F.sum("_new").over(order))
    notices = notices.groupBy(*template, "_group").agg(F.max(F.struct("coverage", F.size("ats"), -F.col("diagonal"))).alias("_best"))
    notices = notices.select("text_key", "label", "phrase", (-F.col("_best.col3")).alias("start"), F.col("_best.coverage").alias("coverage"))
    return phrases.unionByName(notices)


def licences(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the places of licence phrases, labels and score.

    ``score`` is the best coverage of any template.  A document without a licence, an empty or a
    null one has no labels ('') and score 0.  Equal texts are scanned row by row and summed up once.
    """
    texts = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    spans = licence_spans(texts)
    place = F.when(F.col("phrase"), F.col("start").cast("long"))
    names = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    found = spans.groupBy("text_key").agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        names(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), names(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_blocks(texts, f"doc_id {kind}, text_key string, n_words long", _word_counts)
    return rows.join(small_side(stored(found)), "text_key", "left").drop("text_key").na.fill(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
