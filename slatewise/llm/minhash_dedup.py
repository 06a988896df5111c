"""Near duplicates by MinHash bands, with sequential Bayesian verification.

Texts with the same set of word shingles are one member.  Members that agree in a band of their MinHash
signatures are candidates.  One bit of every hash goes into a sketch; two sketches are compared batch by
batch, and a pair is given up as soon as the posterior probability that it is similar enough falls below
the chosen chance of a miss.  Survivors are verified on their full sets.

Sets with more shingles of their own than a partner may lack are out beforehand.  Large families of copies
aren't paired with each other: comparisons with one member of each bucket connect them first, and after
that only members of different components meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.components import components
from slatewise.llm.jaccard_join import digests, shingle_sets, verified, whole_sets
from slatewise.llm.text import small_side, stored, text_key
from slatewise.llm.wordhash import lists, map_blocks, mixed

#: Bands of a signature and hashes in each.  At a similarity of 0.85 a pair misses all bands once in 26,000 times.
BANDS, BAND_HASHES = 32, 8
#: Bits compared at a time, and the chance of giving up a pair that is similar enough.
BATCH, MISS = 64, 1e-5


def most_differences(similarity: float, miss: float = MISS) -> list[int]:
    """After each batch, the most differing bits with which a pair stays.

    A bit agrees with probability (1 + J) / 2.  With an even prior for that between 1/2 and 1, the
    posterior chance of ``J >= similarity`` is a ratio of two binomial tails.
    """
    def tail(bits: int, agree: int, q: float) -> float:
        return sum(math.comb(bits + 1, k) * q**k * (1 - q) ** (bits + 1 - k) for k in range(agree + 1))

    out = []
    for bits in range(BATCH, BANDS * BAND_HASHES + 1, BATCH):
        chance = lambda agree: tail(bits, agree, (1 + similarity) / 2) / tail(bits, agree, 0.5)
        out.append(max(d for d in range(bits + 1) if chance(bits - d) >= miss))
    return out


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of each hash function over each set, (functions, sets)."""
    rng = np.random.default_rng(7)
    factors, shifts = rng.integers(1 << 62, 1 << 63, (2, BANDS * BAND_HASHES), np.uint64)
    least = np.empty((len(factors), len(starts)), np.uint64)
    if len(starts):
        values = np.empty_like(hashes)
        for row, factor, shift in zip(least, factors | np.uint64(1), shifts):
            np.multiply(hashes, factor, out=values)
            values += shift
            np.minimum.reduceat(values, starts, out=row)
    return mixed(least)


def signed_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, bands, sketch); no bands and no sketch for an empty set."""
    def make(block: pa.RecordBatch) -> dict:
        hashes, starts = shingle_sets(block["text"], size)
        filled = np.flatnonzero(np.diff(starts))
        least = _signatures(hashes, starts[filled])
        bands = np.zeros((len(filled), BANDS), np.uint64)
        for k in range(BAND_HASHES):
            bands = mixed(bands + least[k * BANDS : (k + 1) * BANDS].T)
        bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
        sketch = np.packbits((least.T & np.uint64(1)).astype(np.uint8), axis=1).reshape(-1).view(np.uint64)
        ends = np.concatenate(([0], np.cumsum(np.diff(starts) > 0)))
        return {"doc_id": block["doc_id"], "text_key": block["text_key"], "n_shingles": pa.array(np.diff(starts), pa.int64()),
                "set_id": digests(hashes, starts), "bands": lists(np.ascontiguousarray(bands).reshape(-1), ends * BANDS),
                "sketch": lists(sketch, ends * (least.shape[0] // BATCH))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_blocks(docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key")), f"doc_id {kind}, text_key string, "
                      "n_shingles long, set_id long, bands array<bigint>, sketch array<bigint>", make)


def _differences(a: str, b: str, batches: int) -> Column:
    return sum(F.bit_count(F.get(f"{a}.sketch", F.lit(k)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(k)))) for k in range(batches))


def _promising(a: str, b: str, percent: int) -> Column:
    """Whether the shingles that both may have allow the similarity and no batch of bits rules it out."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    out = (100 + percent) * F.least(n - F.col(f"{a}.own"), m - F.col(f"{b}.own")) >= percent * (n + m)
    for k, most in enumerate(most_differences(percent / 100)):
        out &= _differences(a, b, k + 1) <= most
    return out


def own_shingles(sets: DataFrame) -> DataFrame:
    """(set_id, own): how many shingles of a set no other one has, where there are any."""
    rows = sets.select("set_id", F.explode("shingles").alias("shingle"))
    owners = rows.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("_last"))
    return owners.where("set_id = _last").groupBy("set_id").agg(F.count("*").alias("own"))


def shared_bands(sets: DataFrame) -> DataFrame:
    """(set_id, bands): the bands in which a set agrees with another one."""
    bucket = Window.partitionBy("band").orderBy("set_id")
    rows = sets.select("set_id", F.explode("bands").alias("band"))
    rows = rows.withColumn("_near", F.coalesce(F.lag("set_id").over(bucket), F.lead("set_id").over(bucket)))
    return rows.where("_near is not null").groupBy("set_id").agg(F.sort_array(F.collect_list("band")).alias("bands"))


def linked_sets(heads: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that link to another one.

    ``heads`` has a row (set_id, n, own, sketch, bands) for each set that shares a band with another.
    """
    members = stored(heads.select("set_id", "n", "own", "sketch", F.explode("bands").alias("band")))
    centres = members.groupBy("band").agg(F.min(F.struct("own", "set_id", "n", "sketch")).alias("c")).select(F.col("band").alias("at"), "c.*")
    pairs = members.alias("m").join(centres.alias("c"), (F.col("m.band") == F.col("c.at")) & (
        F.col("m.set_id") != F.col("c.set_id")) & _promising("m", "c", percent))
    nearest = pairs.groupBy(F.col("m.set_id").alias("a")).agg(F.min_by("c.set_id", F.struct(
        _differences("m", "c", BANDS * BAND_HASHES // BATCH), "c.set_id")).alias("b"))
    links = stored(verified(nearest, sets, percent))

    named = members.join(components(links), F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed_buckets = named.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b").select("band")
    named = named.join(mixed_buckets, "band").join(heads.select("set_id", "bands"), "set_id")
    named = stored(named.join(sets.select("set_id", "shingles"), "set_id"))
    # A pair meets in every band that both have and counts in the first one; only links leave the join.
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    rest = named.alias("x").join(named.alias("y"), (F.col("x.band") == F.col("y.band")) & (
        F.col("x.component") < F.col("y.component")) & _promising("x", "y", percent) & (
        F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0)) == F.col("x.band")) & (
        (100 + percent) * shared >= percent * (F.col("x.n") + F.col("y.n"))))
    return components(links.unionByName(rest.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document; ``docs`` has doc_id and text.

    Documents link when their sets of ``size``-word shingles, case of A to Z aside, have a Jaccard
    similarity of ``percent`` or more.  A text of fewer words has its whole sequence as its one shingle.  A
    document without words links with nothing.  ``component_id`` is the smallest doc_id reachable by links,
    and the documents that have it are kept; so is one whose component has no id at all.
    """
    found = stored(signed_sets(docs, size))
    sets = found.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("text_key", "n_shingles", "bands", "sketch")).alias("s"))
    sets = stored(sets.select("set_id", "least", "s.text_key", F.col("s.n_shingles").alias("n"), "s.bands", "s.sketch"))
    shared = stored(shared_bands(sets))
    open_texts = stored(sets.join(shared, "set_id").select(F.col("text_key").alias("_key")))
    texts = docs.select("text").join(small_side(open_texts), text_key(F.col("text")) == F.col("_key"), "left_semi")
    whole = stored(whole_sets(texts, size).dropDuplicates(["set_id"]))
    heads = sets.select("set_id", "n", "sketch").join(shared, "set_id").join(own_shingles(whole), "set_id", "left")
    heads = heads.withColumn("own", F.coalesce("own", F.lit(0))).where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
    joined = linked_sets(stored(heads), whole, percent)

    named = sets.select("set_id", "least").join(joined, F.col("set_id") == F.col("node"), "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select(F.col("set_id").alias("_set"), "component_id")
    out = found.join(named, F.col("set_id") == F.col("_set"), "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
