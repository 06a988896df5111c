"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends the tree: from each level it goes on to the child with the largest draw.  A shard draws
``ln(u) / weight`` with ``u`` hashed from the row's key and the shard's number, and a rack or region draws
what its best shard does, which is in proportion to the weight below it.  When a weight changes or a shard is
added anywhere, rows only move into or out of that shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.text import small_side, stored

#: Rows numbered together when slots are given out (a power of two).
SLOT_BLOCK_BITS = 16

Leaf = tuple[str, str, int, float]


def even_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> list[Leaf]:
    """(region, rack, shard, weight) of equal shards, filling one rack after the other."""
    return [(f"region{s // (shards_per_rack * racks_per_region)}", f"rack{s // shards_per_rack}", s, 1.0)
            for s in range(shards)]


def _largest(draws: Iterable[Column]) -> Column:
    draws = list(draws)
    return F.greatest(*draws) if len(draws) > 1 else draws[0]


def shard_of(key: Column, tree: Sequence[Leaf]) -> Column:
    """Shard of a key.  Equal keys, nulls included, share a shard; weights must be positive."""
    racks: dict[tuple[str, str], list[Column]] = {}
    for region, rack, shard, weight in tree:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draw = F.struct((F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))
        racks.setdefault((region, rack), []).append(draw)
    regions: dict[str, list[Column]] = {}
    for (region, _), draws in racks.items():
        regions.setdefault(region, []).append(_largest(draws))
    return _largest(map(_largest, regions.values()))["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Rows are numbered in blocks of at most 65,536 and a block starts where the earlier ones of its
    shard end, so neither a large shard nor a key that many rows share meets in one task.
    The rows are stored once, which fixes their order; keep wide columns out.
    """
    rows = stored(rows.withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_block", F.shiftright("_at", SLOT_BLOCK_BITS))
    earlier = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(F.col(shard).alias("_s"), F.col("_block").alias("_b")).agg(F.count("*").alias("_n"))
    starts = stored(starts.select("_s", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy(shard, "_block").orderBy("_at")
    numbered = rows.withColumn("_row", F.row_number().over(within))
    joined = numbered.join(small_side(starts), (F.col(shard) == F.col("_s")) & (F.col("_block") == F.col("_b")))
    columns = [c for c in rows.columns if c not in ("_at", "_block", slot)]
    return joined.select(*columns, (F.col("_start") + F.col("_row") - 1).alias(slot))
