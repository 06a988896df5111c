"""Language-model scores of texts from a hierarchical Pitman-Yor model.

Every context has a restaurant that seats the words which followed it; a context is the preceding word
(0 at the start).  A new table in any of them sends a customer to the restaurant of all words, which the
contexts share, and a new table there takes one of the known words, or an unknown one, with equal chance.
Seating is sampled by Gibbs and predictive probabilities are averaged over samples.

Words are counted per context over all training texts and dealt out by ranges of their hash, so that a
word's contexts stay together; each range gets the totals of the contexts in it from all others.  To score
texts, blocks of them send their tokens to the ranges and get back one partial sum per text and range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.text import stored
from slatewise.llm.wordhash import BASE, Words, blocks, map_blocks, mixed

#: Words with their contexts in one range of hashes, and occurrences of all of them that a part of it takes
#: (about 8 bytes each in a worker).
RANGE_WORDS, PART_ROWS = 500_000, 20_000_000
#: Low bits of a token, which tell a word's contexts apart; those above are the word's and give its range.
PAIR_BITS = 40
#: Seatings that only settle the totals, and seatings whose probabilities are averaged.
SWEEPS, SAMPLES = 3, 4
STRENGTH = 1.0


def held_out(doc_id: Column) -> Column:
    """Every tenth document, by a checksum of its id, is not learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's words (0: the end) and of their contexts, and the text each belongs to."""
    words = Words(texts)
    ends = words.first[1:]
    word = np.insert(words.hash, ends, 0)
    return word, np.concatenate((np.zeros(1, np.uint64), word[:-1])), np.insert(words.text, ends, np.arange(len(ends)))


def _tokens(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One hash for each word and context."""
    low = mixed(word * np.uint64(BASE) + context) >> np.uint64(64 - PAIR_BITS)
    return word >> np.uint64(PAIR_BITS) << np.uint64(PAIR_BITS) | low


def token_counts(docs: DataFrame) -> DataFrame:
    """(word, context, n): every word of the texts by context and its number in the rows with ``learn``."""
    def make(block: pa.RecordBatch) -> dict:
        word, context, of = _pairs(block["text"])
        learn = np.asarray(block["learn"].cast(pa.int8()))
        _, first, back = np.unique(_tokens(word, context), return_index=True, return_inverse=True)
        return {"word": pa.array(word[first].view(np.int64)), "context": pa.array(context[first].view(np.int64)),
                "n": pa.array(np.bincount(back, learn[of], len(first)).astype(np.int64))}
    return map_blocks(docs.select("text", "learn"), "word long, context long, n long", make).groupBy("word", "context").agg(F.sum("n").alias("n"))


class Totals(NamedTuple):
    """What a range needs to know of all others, besides its contexts."""

    tokens: int
    distinct: int
    tables: float
    all_tables: float
    discount: float
    all_discount: float


class Range(NamedTuple):
    """Words of one range by context, sorted by token, and the totals of their contexts."""

    token: np.ndarray
    word: np.ndarray
    context: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    customers: np.ndarray
    tables: np.ndarray


def seated(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample the number of tables at which each dish's customers sit.

    With n customers at t tables the next one opens a table with odds ``pull`` to n - discount * t.
    Customers are seated one by one at first and then in blocks of a 32nd of those present, which share
    one chance, so the number of steps grows with the logarithm of the most frequent word's count.
    """
    tables = (customers > 0).astype(np.int64)
    active = np.flatnonzero(customers > 1)
    present = np.ones(len(active), np.int64)
    while len(active):
        block = np.minimum(np.maximum(present // 32, 1), customers[active] - present)
        odds = pull[active]
        tables[active] += rng.binomial(block, odds / (present - discount * tables[active] + odds))
        present = present + block
        more = present < customers[active]
        active, present = active[more], present[more]
    return tables


def read_range(rows: pa.Table) -> Range:
    """Take apart the rows of ``with_contexts``."""
    word = rows["word"].is_valid()
    pairs, contexts = rows.filter(word), rows.filter(pa.compute.invert(word)).sort_by("context")
    words, of = pairs["word"].to_numpy().view(np.uint64), pairs["context"].to_numpy()
    token = _tokens(words, of.view(np.uint64))
    order, known = np.argsort(token), contexts["context"].to_numpy()
    return Range(token[order], np.unique(words[order], return_inverse=True)[1], np.searchsorted(known, of[order]),
                 pairs["n"].to_numpy()[order], known, contexts["n"].to_numpy(), contexts["tables"].to_numpy())


def seating(r: Range, totals: Totals, samples: int) -> tuple:
    """Seat the words of one range: tables by context, tables of the shared restaurant, and for each token its
    word's count and its predictive probability averaged over the last ``samples`` seatings."""
    word, n = r.word, r.n
    of_word = np.bincount(word, n)
    rng = np.random.default_rng(int(r.token[0]) if len(r.token) else 0)
    even = 1 / (totals.distinct + 1)
    total = STRENGTH + r.customers[r.context]
    pull = STRENGTH + totals.discount * r.tables[r.context]
    everyone, open_all = STRENGTH + totals.tables, STRENGTH + totals.all_discount * totals.all_tables
    shared = (of_word + 1) / (totals.tokens + totals.distinct + 1)
    average, tables, above = np.zeros(len(n)), np.zeros(len(n)), np.zeros(len(of_word))
    for step in range(samples + 1):
        tables = seated(n, pull * shared[word], totals.discount, rng)
        sent = np.bincount(word, tables).astype(np.int64)
        above = seated(sent, np.full(len(sent), open_all * even), totals.all_discount, rng)
        shared = (sent - totals.all_discount * above + open_all * even) / everyone
        if step:
            average += (n - totals.discount * tables + pull * shared[word]) / total / samples
    return np.bincount(r.context, tables, len(r.contexts)), above.sum(), of_word[word], average


def context_totals(parts: DataFrame) -> DataFrame:
    """(range, context, n, tables): for each context of a range the sums over all ranges."""
    everywhere = Window.partitionBy("context")
    return parts.select("range", "context", F.sum("n").over(everywhere).alias("n"), F.sum("tables").over(everywhere).alias("tables"))


def with_contexts(counts: DataFrame, contexts: DataFrame) -> DataFrame:
    """The words of each range and, as rows without a word, the totals of its contexts."""
    return counts.select("range", "word", "context", "n", F.lit(None).cast("double").alias("tables")).unionByName(
        contexts.select("range", F.lit(None).cast("long").alias("word"), "context", "n", "tables"))


def _sampled_tables(rows: pa.Table, totals: Totals) -> pa.Table:
    """One range's customers and tables by context; the first row also has the tables of the shared restaurant."""
    r = read_range(rows)
    tables, above, _, _ = seating(r, totals, 1)
    shared = np.zeros(len(tables))
    shared[:1] = above
    return pa.table({"range": pa.array(np.full(len(tables), rows["range"][0].as_py()), pa.int32()), "context": r.contexts,
                     "n": np.bincount(r.context, r.n, len(tables)).astype(np.int64), "tables": tables.astype(float), "above": shared})


def settled_totals(counts: DataFrame) -> tuple[Totals, DataFrame]:
    """Sample seatings until the numbers of tables per context, which all ranges share, settle.

    ``counts`` is (range, word, context, n); the second result is that of ``context_totals``.
    """
    p = counts.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct"),
                   F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    words = counts.groupBy("word").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("sent"))
    w = words.agg(F.count_if(F.col("n") > 0).alias("distinct"), F.count_if(F.col("sent") == 1).alias("once"),
                  F.count_if(F.col("sent") == 2).alias("twice")).first()
    # The usual estimate of a discount, from the dishes seen once and twice.
    discount = lambda one, two: min(max(one / (one + 2 * two), 0.1), 0.9) if one else 0.5
    totals = Totals(p.n or 0, w.distinct, p.distinct, w.distinct, discount(p.once, p.twice), discount(w.once, w.twice))
    parts = counts.groupBy("range", "context").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).cast("double").alias("tables"))
    for _ in range(SWEEPS):
        parts = stored(with_contexts(counts, context_totals(parts)).groupBy("range").applyInArrow(
            lambda rows: _sampled_tables(rows, totals), "range int, context long, n long, tables double, above double"))
        sums = parts.agg(F.sum("tables").alias("tables"), F.sum("above").alias("above")).first()
        totals = totals._replace(tables=sums.tables or 0, all_tables=sums.above or 0)
    return totals, context_totals(parts)


def _range(words: Column, ranges: int) -> Column:
    """Range of a word's hash: its bits above ``PAIR_BITS``, evenly divided."""
    return F.floor(F.shiftrightunsigned(words, PAIR_BITS) * ranges / (1 << 64 - PAIR_BITS)).cast("int")


def token_blocks(docs: DataFrame, ranges: int) -> DataFrame:
    """One row per block of texts and range of hashes: which of the block's texts have which tokens.

    ``ends`` tells where each token's entries in ``texts`` and ``times`` end.  The row of range 0 also
    carries the texts' ids and numbers of tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"block string, size int, range int, hashes array<bigint>, ends array<int>, texts array<int>, times array<int>, "
              f"ids array<{kind}>, tokens array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for block in blocks(batch):
                yield _entries(block, f"{TaskContext.get().partitionId()}-{number}", ranges)
                number += 1

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _entries(block: pa.RecordBatch, name: str, ranges: int) -> pa.RecordBatch:
    (words, contexts, of), size = _pairs(block["text"]), len(block)
    hashes, word = np.unique(_tokens(words, contexts), return_inverse=True)
    entries, times = np.unique(word * size + of, return_counts=True)
    word, text = np.divmod(entries, size)
    ends = np.searchsorted(word, np.arange(len(hashes)), side="right")
    part = ((hashes >> np.uint64(PAIR_BITS)) * np.uint64(ranges) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
    cuts = np.searchsorted(part, np.arange(ranges + 1))
    rows = np.concatenate(([0], ends))[cuts]
    ends = ends - np.repeat(rows[:-1], np.diff(cuts))

    def cut(values: np.ndarray, at: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, kind))

    once = lambda values: pa.ListArray.from_arrays(pa.array([0, *[size] * ranges], pa.int32()), values)
    return pa.RecordBatch.from_pydict({
        "block": [name] * ranges, "size": pa.array([size] * ranges, pa.int32()), "range": pa.array(range(ranges), pa.int32()),
        "hashes": cut(hashes.view(np.int64), cuts, pa.int64()), "ends": cut(ends, cuts, pa.int32()),
        "texts": cut(text, rows, pa.int32()), "times": cut(times, rows, pa.int32()),
        "ids": once(block["doc_id"]), "tokens": once(pa.array(np.bincount(of, minlength=size), pa.int64()))})


def _summed(entries: pa.Table, counts: pa.Table, totals: Totals, smooth: float) -> pa.Table:
    """Partial sums of each block's texts over the words of one range."""
    known = read_range(counts)
    _, _, n, chance = seating(known, totals, SAMPLES)
    values = {"n_known": n > 0, "base": np.log10(n + smooth), "score": np.log10(chance)}
    sums = {k: [] for k in values}
    for row in range(len(entries)):
        value = lambda c: entries[c][row].values.to_numpy()
        size, texts, times = entries["size"][row].as_py(), value("texts"), value("times")
        at = np.repeat(np.searchsorted(known.token, value("hashes").view(np.uint64)), np.diff(value("ends"), prepend=0))
        for k, v in values.items():
            sums[k].append(np.bincount(texts, times * v[at], size))
    packed = {k: pa.array(v, pa.list_(pa.float64())) for k, v in sums.items()}
    return pa.table({"block": entries["block"], "ids": entries["ids"], "tokens": entries["tokens"], **packed})


def _gathered(rows: pa.Table) -> pa.Table:
    """One row per text of a block, its partial sums added up."""
    total = lambda c: np.sum([x.values.to_numpy() for x in rows[c]], axis=0)
    ids = next(i for i in range(len(rows)) if len(rows["tokens"][i]))
    return pa.table({"doc_id": rows["ids"][ids].values, "n_tokens": rows["tokens"][ids].values,
                     "n_known": pa.array(total("n_known").round().astype(np.int64)), "base": total("base"), "score": total("score")})


def range_parts(counts: DataFrame) -> DataFrame:
    """(range, parts): a range whose words are in very many texts is dealt out in parts, each with the range's counts."""
    return counts.groupBy("range").agg((F.floor(F.sum("n") / PART_ROWS) + 1).cast("int").alias("parts"))


def scored(docs: DataFrame, smooth: float = 0.1) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    Tokens are the words, case of A to Z aside, and one end; a null or empty text has the end alone.
    ``score`` is the model's log10 probability of the text and ``base_score`` that of smoothed counts.
    """
    counts = stored(token_counts(docs.select("text", (~held_out(F.col("doc_id"))).alias("learn"))))
    ranges = max(8, -(-counts.count() // RANGE_WORDS))
    counts = stored(counts.withColumn("range", _range(F.col("word"), ranges)).repartition(ranges, "range"))
    totals, contexts = settled_totals(counts)

    parts = F.broadcast(stored(range_parts(counts)))
    counted = with_contexts(counts, contexts).join(parts, "range").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    entries = token_blocks(docs, ranges).join(parts, "range", "left").withColumn(
        "part", F.coalesce(F.pmod(F.hash("block"), "parts"), F.lit(0))).drop("parts")
    kind = docs.schema["doc_id"].dataType.simpleString()
    keys = ("range", "part")
    sums = entries.groupBy(*keys).cogroup(counted.groupBy(*keys)).applyInArrow(
        lambda left, right: _summed(left, right, totals, smooth),
        f"block string, ids array<{kind}>, tokens array<bigint>, n_known array<double>, base array<double>, score array<double>")
    rows = sums.groupBy("block").applyInArrow(
        _gathered, f"doc_id {kind}, n_tokens long, n_known long, base double, score double")
    norm = math.log10(totals.tokens + smooth * (totals.distinct + 1))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                       F.lit(totals.tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * norm).alias("base_score"), "score")
