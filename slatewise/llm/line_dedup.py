"""Deleting runs of lines that an earlier document, or an earlier part of the same one, has.

Line hashes are winnowed in windows of whole lines that hold at least 50 words: each window selects its
smallest line hash.  Two texts that share 50 words in whole lines always select the same line of them, so
only windows whose selected line was selected at several places go on.  Every later place of a window is
matched with the first one, the match is extended both ways while the lines stay equal, and the lines it
covers are deleted.  A window that very many documents share costs one match each, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.arrays import explode_once
from slatewise.llm.text import let, small_side, stored, words

WINDOW_WORDS = 50
IDENTITY = ("_id", "_key")
#: Most texts whose repeated places a join may copy to every executor.
BROADCAST_TEXTS = 100_000


def _identity(docs: DataFrame) -> list[Column]:
    return [F.col("doc_id").alias("_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key")]


def _with_lines(docs: DataFrame) -> DataFrame:
    """Lines with a word of each text that has a window, and the words' places among them.

    ``lines`` has line numbers and hashes, ``owner`` the index of each word's line and ``starts`` the index of
    each line's first word, so the ends of a window are looked up.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("hash"), F.size(words(x)).alias("n")))
    owners = lambda kept: F.flatten(F.transform(kept, lambda x, i: F.array_repeat(i, x["n"])))
    opens = lambda kept: F.flatten(F.transform(kept, lambda x: F.concat(
        F.array(F.lit(True)), F.array_repeat(F.lit(False), x["n"] - 1))))
    starts = lambda kept: let(opens(kept), lambda new: F.filter(
        F.sequence(F.lit(0), F.size(new) - 1), lambda at: F.get(new, at)))
    placed = let(F.filter(lines, lambda x: x["n"] > 0), lambda kept: let(owners(kept), lambda owner: F.when(
        F.size(owner) >= WINDOW_WORDS, F.struct(kept.alias("lines"), owner.alias("owner"), starts(kept).alias("starts")))))
    return docs.withColumn("_placed", placed)


def _windows(placed: Column) -> Column:
    """Windows from each line on: the selected ``least`` hash and its place ``at``, a digest, and the first and last line."""
    def window(start: Column, i: Column) -> Column:
        last = F.get(placed["owner"], start + WINDOW_WORDS - 1)
        hashes = lambda last: F.transform(F.slice(placed["lines"], i + 1, last - i + 1), lambda x: x["hash"])
        return let(last, lambda last: let(hashes(last), lambda h: let(F.array_min(h), lambda least: F.struct(
            least.alias("least"), (i + F.array_position(h, least)).alias("at"), F.xxhash64(h).alias("digest"),
            i.alias("first"), last.alias("last")))))
    return F.transform(F.filter(placed["starts"], lambda start: start + WINDOW_WORDS <= F.size(placed["owner"])), window)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(_id, _key, windows) of each document that has a window."""
    found = _with_lines(docs).select(*_identity(docs), let(F.col("_placed"), _windows).alias("windows"))
    return found.where("windows is not null")


def repeated_windows(found: DataFrame) -> DataFrame:
    """(_id, _key, first, last, origin): each later place of a window, and the first one."""
    selected = F.array_distinct(F.transform("windows", lambda w: F.struct(w["least"], w["at"])))
    selected = explode_once(found.select(selected.alias("w")), F.col("w"), "s").groupBy("s.least").count()
    selected = stored(selected.where("count > 1").select("least"))
    places = explode_once(found, F.col("windows"), "w").select(*IDENTITY, "w.*").join(small_side(selected), "least")
    place = F.struct(*IDENTITY, "first", "last")
    places = places.select("digest", place.alias("place"))
    firsts = places.groupBy("digest").agg(F.min("place").alias("origin"), F.max("place").alias("_top")).where("origin < _top")
    matches = places.join(firsts.drop("_top"), "digest").where(~F.col("place").eqNullSafe(F.col("origin")))
    return matches.select("place", "origin")


def _surroundings(placed: Column, place: Column) -> Column:
    """A place's line numbers, and the less than a window of lines on either side of it."""
    lines, i, last = placed["lines"], place["first"], place["last"]
    left = F.get(placed["owner"], F.greatest(F.get(placed["starts"], i) - WINDOW_WORDS, F.lit(0)))
    beyond = F.get(placed["starts"], last + 1) + WINDOW_WORDS - 1
    right = F.coalesce(F.get(placed["owner"], beyond), F.size(lines))
    return F.struct(place.alias("place"), F.get(lines, i)["line"].alias("first"), F.get(lines, last)["line"].alias("last"),
                    F.reverse(F.slice(lines, left + 1, i - left)).alias("before"), F.slice(lines, last + 2, right - last - 1).alias("after"))


def _reach(own: Column, other: Column, edge: Column) -> Column:
    """Last line of the surroundings up to which both places are equal."""
    differs = F.filter(F.sequence(F.lit(0), F.size(own)), lambda i: ~F.coalesce(
        F.get(own, i)["hash"] == F.get(other, i)["hash"], F.lit(False)))
    same = F.get(differs, F.lit(0))
    return F.when(same > 0, F.get(own, same - 1)["line"]).otherwise(edge)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(_id, _key, _runs): the (first, last) line numbers of each document that stand earlier elsewhere.

    Documents come in order of doc_id (null first), then of their text's digest.  Rows equal in
    both are one document: none of them is a repeat of the other.
    """
    matches = stored(repeated_windows(stored(fingerprints(docs))))
    both = matches.select(F.explode(F.array("place", "origin")).alias("place")).distinct()
    wanted = both.groupBy("place._id", "place._key").agg(F.collect_list("place").alias("_places"))
    wanted = small_side(stored(wanted.withColumnsRenamed({"_id": "_at", "_key": "_of"})), most=BROADCAST_TEXTS)
    texts = docs.select(*_identity(docs), "text").join(wanted, F.col("_id").eqNullSafe(F.col("_at")) & (F.col("_key") == F.col("_of")))
    near = _with_lines(texts).select(let(F.col("_placed"), lambda placed: F.transform(
        "_places", lambda place: _surroundings(placed, place))).alias("_near"))
    near = stored(explode_once(near, F.col("_near"), "n").select(F.xxhash64("n.place").alias("_n"), "n").dropDuplicates(["_n"]))
    side = lambda name: near.select(F.col("_n").alias(f"_{name}"), F.col("n").alias(name))
    pairs = matches.select(F.xxhash64("place").alias("_a"), F.xxhash64("origin").alias("_b")).join(side("a"), "_a").join(side("b"), "_b")
    run = F.struct(_reach(F.col("a.before"), F.col("b.before"), F.col("a.first")).alias("first"),
                   _reach(F.col("a.after"), F.col("b.after"), F.col("a.last")).alias("last"))
    return pairs.groupBy("a.place._id", "a.place._key").agg(F.array_sort(F.collect_set(run)).alias("_runs"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Delete repeated runs from ``text``; add ``n_lines`` and ``n_deleted``.

    Null texts stay null and have one empty line; a text that repeats wholly becomes empty.
    """
    runs = small_side(stored(repeated_runs(docs)).withColumnsRenamed({"_id": "_run_id", "_key": "_run_key"}))
    own = _identity(docs)[1]
    joined = docs.join(runs, F.col("doc_id").eqNullSafe(F.col("_run_id")) & (own == F.col("_run_key")), "left")
    body = F.coalesce("text", F.lit(""))
    kept = F.when(F.col("_runs").isNotNull(), F.filter(F.split(body, "\n"), lambda _, i: ~F.exists(
        "_runs", lambda r: i.between(r["first"], r["last"]))))
    result = let(kept, lambda k: F.struct(F.size(k).alias("n"), F.array_join(k, "\n").alias("text")))
    out = joined.withColumn("n_lines", F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit(""))) + 1)
    out = out.withColumn("_kept", F.when(F.col("_runs").isNotNull(), result))
    out = out.withColumn("n_deleted", F.when(F.col("_runs").isNull(), 0).otherwise(F.col("n_lines") - F.col("_kept.n")))
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.col("_kept.text"))
    return out.withColumn("text", text).drop("_runs", "_run_id", "_run_key", "_kept")
