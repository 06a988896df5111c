"""Joining documents whose sets of word shingles overlap enough, by grouped prefixes.

Two sets with Jaccard similarity t or more share a shingle among the first ``n - ceil(t * n) + 1`` of
each, in any common order.  The order here is rarest first, so that most prefixes match nothing:

1. Documents with the same set are one member.  A member with more shingles of its own than a
   partner may lack is out; a fixed part of all hashes, the low ones, decides that.
2. The other members' shingles are counted and ordered.  Members with the same prefix and size form
   a group.
3. Each member is verified against the member that shares its prefix most and has the fewest shingles
   of its own, which joins large families of near copies without pairing them all.
4. Groups whose sizes and shared prefix shingles allow a link are paired, expanded to members not
   yet connected, and verified.  No link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.components import components
from slatewise.llm.text import small_side, stored, text_key
from slatewise.llm.wordhash import Words, lists, map_blocks, mixed

#: A shingle's hash has 50 bits: the number of its text within a block stands above them for sorting.
HASH_BITS = 50


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and where each text's begin.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    words = Words(texts)
    count = np.diff(words.first)
    hashes, at = words.shingles(size)
    parts = [(hashes, words.text[at])]
    for n in range(1, size):
        hashes, at = words.shingles(n)
        whole = count[words.text[at]] == n
        parts.append((mixed(hashes[whole] + np.uint64(n)), words.text[at[whole]]))
    keys = np.concatenate([(t.astype(np.uint64) << np.uint64(HASH_BITS)) | (h >> np.uint64(64 - HASH_BITS))
                           for h, t in parts])
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), starts


def digests(hashes: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A long that stands for each set; null for the empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(1)))))
    return pa.array(mixed(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64), mask=starts[1:] == starts[:-1])


def low_bound(percent: int) -> int:
    """Hashes below this are low: over one and a half times the part that linked sets may lack."""
    return int(min(1.0, 1.6 * (100 - percent) / 100) * (1 << HASH_BITS))


def sampled_sets(docs: DataFrame, size: int, low_hashes: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, sample): the sample has the hashes below ``low_hashes``."""
    bound = np.uint64(low_hashes)

    def make(block: pa.RecordBatch) -> dict:
        hashes, starts = shingle_sets(block["text"], size)
        low = hashes < bound
        ends = np.concatenate(([0], np.cumsum(low)))[starts]
        return {"doc_id": block["doc_id"], "text_key": block["text_key"], "n_shingles": pa.array(np.diff(starts), pa.int64()),
                "set_id": digests(hashes, starts), "sample": lists(hashes[low], ends)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_blocks(docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key")),
                      f"doc_id {kind}, text_key string, n_shingles long, set_id long, sample array<bigint>", make)


def whole_sets(texts: DataFrame, size: int) -> DataFrame:
    """(set_id, n, shingles) of each text."""
    def make(block: pa.RecordBatch) -> dict:
        hashes, starts = shingle_sets(block["text"], size)
        return {"set_id": digests(hashes, starts), "n": pa.array(np.diff(starts), pa.int64()),
                "shingles": lists(hashes, starts)}
    return map_blocks(texts.select("text"), "set_id long, n long, shingles array<bigint>", make)


def _spare(n: Column, percent: int) -> Column:
    """Shingles that a set of ``n`` may have beyond those of a linked one."""
    return F.floor(n * (100 - percent) / 100)


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough, from their sizes and the shingles only they have."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n - F.col(f"{a}.own"), m - F.col(f"{b}.own"))
    return (100 + percent) * most >= percent * (n + m)


def _enough_in_prefixes(percent: int) -> Column:
    """Whether two prefixes share enough for their sets to be similar.

    Up to the end of the prefix that ends first, the sets share only what the prefixes do; beyond it
    they share at most the rest of that set.
    """
    rest = lambda s: F.col(f"{s}.n") - _spare(F.col(f"{s}.n"), percent) - 1
    most = F.size(F.array_intersect("x.prefix", "y.prefix")) + F.greatest(rest("x"), rest("y"))
    return (100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets have the similarity."""
    pairs = stored(pairs.select("a", "b"))
    count = pairs.count()
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"_{name}"))
    # Few pairs go to the sets, so that only sets in a pair are shuffled, and those of the left side once.
    right = side("b").join(small_side(pairs.select("b").distinct(), count), "b", "left_semi")
    both = side("a").join(small_side(pairs, count), "a").join(right, "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.withColumn("_shared", shared).where(
        100 * F.col("_shared") >= percent * (F.size("_a") + F.size("_b") - F.col("_shared"))).select("a", "b")


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, n, own, prefix): ``own`` counts shingles no other set has, which match nothing.

    In a prefix the bits above a shingle's hash tell how frequent it is, so that one long both orders and names it.
    """
    rows = sets.select("set_id", F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = F.shiftleft(F.floor(F.log2("df") * 256).cast("long"), HASH_BITS).bitwiseOR(F.col("shingle"))
    shared = rows.join(counts.select("shingle", ranked.alias("ranked")), "shingle").groupBy("set_id").agg(
        F.array_sort(F.collect_list("ranked")).alias("order")).join(sets.select("set_id", "n"), "set_id")
    own = F.col("n") - F.size("order")
    length = (_spare(F.col("n"), percent) + 1 - own).cast("int")
    return shared.withColumn("own", own).withColumn("length", length).where("length > 0").select(
        "set_id", "n", "own", F.slice("order", F.lit(1), F.col("length")).alias("prefix"))


def meeting_points(heads: DataFrame) -> DataFrame:
    """``heads`` with a row for each ``shingle`` of its prefix that another component has in one, too.

    Most shingles of a prefix stay within a component.  Only ids are shuffled to find the others, and only
    these get a row that carries the whole prefix.
    """
    posted = heads.select("group", "component", F.explode("prefix").alias("shingle"))
    everywhere = Window.partitionBy("shingle")
    posted = posted.withColumns({"_least": F.min("component").over(everywhere), "_most": F.max("component").over(everywhere)})
    shared = posted.where("_least < _most").groupBy("group", "component").agg(F.collect_list("shingle").alias("_shared"))
    return heads.join(shared, ["group", "component"]).withColumn("shingle", F.explode("_shared")).drop("_shared")


def linked_sets(members: DataFrame, percent: int) -> DataFrame:
    """(node, component) over ids of sets that link to another set."""
    sets = stored(members)
    heads = stored(prefixes(sets, percent).withColumn("group", F.xxhash64("n", "own", "prefix")))
    postings = heads.select("set_id", "n", "own", F.explode("prefix").alias("shingle"))
    centres = postings.groupBy("shingle").agg(F.min(F.struct("own", "set_id", "n")).alias("c"))
    stars = postings.alias("p").join(centres, "shingle").where(F.col("p.set_id") != F.col("c.set_id")).where(
        _possible("p", "c", percent))
    stars = stars.groupBy(F.col("p.set_id").alias("a"), F.col("c.set_id").alias("b")).count()
    stars = stars.groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b"))
    first = stored(verified(stars, sets, percent))
    joined = components(first)

    # A unit is the members of a group that are connected already; only different components meet.
    units = stored(heads.join(joined, F.col("set_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "set_id")).drop("node"))
    posted = meeting_points(units.groupBy("group", "component").agg(
        F.first("n").alias("n"), F.first("own").alias("own"), F.first("prefix").alias("prefix")))
    # A pair meets at each shingle that both prefixes have and is made at the first one only.
    first_shared = F.get(F.array_intersect("x.prefix", "y.prefix"), F.lit(0)) == F.col("x.shingle")
    pairs = posted.alias("x").join(posted.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (
        F.col("x.component") < F.col("y.component")) & _possible("x", "y", percent) & first_shared & _enough_in_prefixes(percent))
    pairs = pairs.select(*[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "xy" for c in ("group", "component")])
    member = lambda s, name: units.select(F.col("group").alias(f"{s}_group"), F.col("component").alias(f"{s}_component"),
                                          F.col("set_id").alias(name))
    expanded = pairs.join(member("x", "a"), ["x_group", "x_component"]).join(member("y", "b"), ["y_group", "y_component"])
    return components(first.union(verified(expanded, sets, percent)))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, family) of every document.

    Documents link when their sets of ``size``-word shingles, case of A to Z aside, have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest doc_id reachable by links.
    A document without words links with nothing and keeps its own id.  ``family`` is equal for the
    documents of a component even if their ids are null or repeated, and null without words.
    """
    sampled = sampled_sets(docs, size, low_bound(percent))
    # The sample is made again rather than stored: it is as large as the texts.
    found = stored(sampled.drop("sample"))
    owners = sampled.where("set_id is not null").select("set_id", F.explode("sample").alias("shingle")).groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("_last"))
    own = owners.where("set_id = _last").groupBy("set_id").agg(F.count("*").alias("own"))
    rows = found.where("set_id is not null").groupBy("set_id", "doc_id", "text_key").agg(
        F.first("n_shingles").alias("n"), F.count("*").alias("rows"))
    sets = rows.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key", "n", "rows")).alias("one"))
    open_sets = sets.where(100 * F.col("one.n") >= percent * (F.col("one.n") + 1)).join(own, "set_id", "left")
    open_sets = small_side(stored(open_sets.where(F.coalesce("own", F.lit(0)) <= _spare(F.col("one.n"), percent)).select(
        F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key"), F.col("one.rows").alias("_rows"))))
    texts = lambda which: docs.select("doc_id", "text").join(
        open_sets.where(which), F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("text")) == F.col("_key")), "left_semi")
    # One row stands for each set; only rows that are there twice have to be told apart.
    members = whole_sets(texts("_rows = 1"), size).union(whole_sets(texts("_rows > 1"), size).dropDuplicates(["set_id"]))
    joined = linked_sets(members, percent)

    least = found.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("_least"), F.count("*").alias("_rows"))
    least = least.join(joined, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    named = least.groupBy("component").agg(F.min("_least").alias("component_id"), F.sum("_rows").alias("_all"))
    named = least.join(named.where("_all > 1"), "component").select(F.col("set_id").alias("_set"), "component_id", "component")
    out = found.join(small_side(stored(named)), F.col("set_id") == F.col("_set"), "left")
    return out.select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                      F.coalesce("component", "set_id").alias("family"))


def distinct_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Rows equal in doc_id and text count as one document.
    """
    found = similar_documents(docs, size, percent)
    rows = found.groupBy(F.coalesce(F.col("family").cast("string"), F.concat_ws(" ", "doc_id", "text_key")).alias("_family"),
                         "doc_id", "text_key").agg(F.count("*").alias("_rows"))
    kept = rows.groupBy("_family").agg(F.min(F.struct("doc_id", "text_key", "_rows")).alias("_kept"))
    kept = small_side(stored(kept.select("_kept")))
    joined = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept.doc_id")) & (text_key(F.col("text")) == F.col("_kept.text_key")))
    single = joined.where("_kept._rows = 1").select(*docs.columns)
    return single.union(joined.where("_kept._rows > 1").dropDuplicates(["_kept"]).select(*docs.columns))
