"""Mixing sources to target sizes by hash thresholds.

Every row has a hashed position.  A source's extra copies go to the rows below a threshold
position; the threshold is found from sums by hash bucket, refining only the bucket in which the
budget ends.  Nothing is sorted, and a rerun over the same rows takes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.text import small_side, stored, words

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
#: Bits of a position, and those that one round of histograms resolves.
POSITION_BITS, ROUND_BITS = 60, 12


def position(key: Column) -> Column:
    """60 bits: 36 from the key, then 24 that part rows with equal keys."""
    low = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 40)
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 28), 24).bitwiseOR(low)


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``target`` of each row of (source, source_size).

    Sources in order of their name, null last, take the weights in turn and divide ``share`` times
    the total size.  A target ends at twice its source's size and the rest is divided again: with
    sources ordered by the level at which they fill up, the common level is the first one that
    does not fill the next source.  One row per source is ordered in one task.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1
    cap = F.col("source_size") * MOST_COPIES
    df = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    df = df.withColumn("_full", cap / F.col("_weight"))
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weight = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    df = df.withColumn("_level", left / weight)
    df = df.withColumn("_order", F.row_number().over(filled))
    level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_order", "_level"))).over(every)["_level"]
    target = F.least(cap.cast("double"), F.coalesce(level * F.col("_weight"), cap.cast("double")))
    return df.select("source", "source_size", target.alias("target"))


def thresholds(rows: DataFrame, budgets: DataFrame | None = None) -> DataFrame:
    """How to mix rows of (source, size, position).

    Returns per source its size and target, ``copies`` that every row gets, and ``below``: rows at a
    smaller position get one more.  The sum taken differs from the target by at most half the size
    of one row.  ``budgets`` (source, source_size, target) replaces the default targets.
    """
    if budgets is None:
        budgets = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(budgets.withColumn("copies", copies.cast("int")).withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("below", F.lit(0).cast("long"))
        .withColumn("open", F.col("rest") > 0))
    for used in range(ROUND_BITS, POSITION_BITS + 1, ROUND_BITS):
        shift = POSITION_BITS - used
        at = F.shiftright("position", shift)
        bound = small_side(state.where("open").select(F.col("source").alias("_s"), F.col("below").alias("_from")))
        inside = rows.join(bound, F.col("source").eqNullSafe(F.col("_s"))).where(
            F.shiftright("position", shift + ROUND_BITS) == F.shiftright("_from", shift + ROUND_BITS))
        sums = inside.groupBy("_s", at.alias("_bucket")).agg(F.sum("size").alias("_size"), F.count("*").alias("_rows"))
        order = Window.partitionBy("_s").orderBy("_bucket")
        sums = sums.withColumn("_upto", F.sum("_size").over(order))
        ends = sums.join(small_side(state.where("open").select(F.col("source").alias("_t"), "rest")),
                         F.col("_s").eqNullSafe(F.col("_t")))
        # The budget ends in the first bucket that exceeds it, or past the last one.
        ends = ends.groupBy("_s").agg(
            F.min(F.when(F.col("_upto") > F.col("rest"), F.struct("_bucket", "_upto", "_size", "_rows"))).alias("_end"),
            F.max("_bucket").alias("_last"))
        e = F.col("_end")
        rest = F.col("rest") - (e["_upto"] - e["_size"])
        single = (e["_rows"] == 1) | F.lit(used == POSITION_BITS)
        take = single & (2 * rest >= e["_size"])
        low = F.shiftleft(F.when(e.isNull(), F.col("_last") + 1).otherwise(e["_bucket"] + take.cast("long")), shift)
        found = F.col("_last").isNotNull()
        state = stored(state.join(ends, F.col("open") & F.col("source").eqNullSafe(F.col("_s")), "left").select(
            "source", "source_size", "target", "copies",
            F.when(e.isNotNull(), rest).otherwise(F.col("rest")).alias("rest"),
            F.when(found, low).otherwise(F.col("below")).alias("below"),
            F.coalesce(e.isNotNull() & ~single, F.lit(False)).alias("open")))
        if state.where("open").isEmpty():
            break
    return state.select("source", "source_size", "target", "copies", "below")


def mixed(docs: DataFrame, size: Column, key: Column, source: str = "source", into: str = "mix") -> DataFrame:
    """Add a struct ``mix``: size, source_size, target and ``copies``, how often the mix takes the row.

    Null sources form a source of their own.  Rows of size 0 never matter to a target and follow
    their position like the others.
    """
    rows = docs.withColumns({"_size": size, "_position": position(key)})
    bounds = thresholds(stored(rows.select(
        F.col(source).alias("source"), F.col("_size").alias("size"), F.col("_position").alias("position"))))
    bounds = small_side(bounds.select(F.col("source").alias("_source"), F.struct(
        "source_size", "target", "copies", "below").alias("_bound")))
    out = rows.join(bounds, F.col(source).eqNullSafe(F.col("_source")), "left")
    b = F.col("_bound")
    copies = b["copies"] + (F.col("_position") < b["below"]).cast("int")
    return out.withColumn(into, F.struct(
        F.col("_size").alias("size"), b["source_size"].alias("source_size"), b["target"].alias("target"),
        copies.alias("copies"))).drop("_size", "_position", "_source", "_bound")


def mixture(docs: DataFrame) -> DataFrame:
    """The mix by number of words: each document as often as it is taken, with all its columns."""
    rows = mixed(docs, F.size(words(F.col("text"))).cast("long"), F.col("doc_id"), into="_mix")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies")))).drop("_mix", "_copy")
