"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each of them.

Rows are leaves.  The leaves of a group ascend by key, and every eight consecutive nodes make one, until
one is left, the group's subroot; the subroots in order of their groups make the root in the same way.

Leaf coordinates come from bitmaps instead of a sort: the keys of each group set bits in chunks of 32,768,
a directory holds the number of rows before each chunk, and a key's rank is that number plus the bits set
below it.  Nodes are then put into arrays of 4,096 slots, which reduce four levels at once inside a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.arrays import explode_once
from slatewise.llm.shard_tree import with_slots
from slatewise.llm.text import let, small_side, stored

#: Bits of a key within its chunk; Spark's bitmaps have 2**15 bits.
CHUNK_BITS = 15
#: Eight nodes make one, and an array of slots holds what four levels reduce to one.
RUN_BITS, LEVELS = 3, 4
BLOCK_BITS = RUN_BITS * LEVELS
#: Most bitmaps, or paths, that a join may copy to every executor; each takes up to 4 kB.
BROADCAST_CHUNKS = 10_000
#: Leading hexadecimal digits of a leaf that part the rows of a key which very many rows share.
SALT = 3
PATH = "array<struct<left:string,right:string>>"


def leaf(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes, a colon and its text; ``-`` for a null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]), 256)


def _rank_in_bitmap(bits: Column, at: Column) -> Column:
    """Number of bits set below position ``at``."""
    whole = F.bitmap_count(F.substring(bits, F.lit(1), F.shiftright(at, 3)))
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    below = F.call_function("shiftleft", F.lit(1), at.bitwiseAND(F.lit(7)).cast("int")) - 1
    return whole + F.bit_count(byte.bitwiseAND(below))


def with_ranks(rows: DataFrame) -> DataFrame:
    """Add ``slot``, each row's place in its ``tree`` by ascending key, and ``total``, the tree's rows.

    Null keys come first.  Rows that share a key follow each other by ``hash``.
    """
    rows = stored(rows.withColumn("_chunk", F.shiftright("key", CHUNK_BITS)).withColumn(
        "_bit", F.col("key").bitwiseAND(F.lit((1 << CHUNK_BITS) - 1))))
    chunks = stored(rows.groupBy("tree", "_chunk").agg(F.count("*").alias("_n"), F.bitmap_construct_agg("_bit").alias("_bits")))
    order = Window.partitionBy("tree").orderBy(F.col("_chunk").asc_nulls_first())
    directory = chunks.select("tree", "_chunk", "_n").withColumns({
        "_before": F.sum("_n").over(order) - F.col("_n"), "total": F.sum("_n").over(Window.partitionBy("tree"))})
    plain = F.col("_chunk").isNotNull() & (F.bitmap_count("_bits") == F.col("_n"))
    directory = directory.drop("_n").withColumnRenamed("tree", "_tree").withColumnRenamed("_chunk", "_at")
    same = (F.col("tree") == F.col("_tree")) & F.col("_chunk").eqNullSafe(F.col("_at"))
    chunks = stored(chunks.withColumn("_plain", plain).join(directory, same).drop("_tree", "_at", "_n"))

    def placed(wanted: Column) -> DataFrame:
        part = chunks.where(wanted).select(F.col("tree").alias("_tree"), F.col("_chunk").alias("_at"), "_bits", "_before", "total")
        return rows.join(small_side(part, most=BROADCAST_CHUNKS), same)

    columns = [c for c in rows.columns if c not in ("_chunk", "_bit")]
    ranked = placed(F.col("_plain")).select(*columns, (F.col("_before") + _rank_in_bitmap(F.col("_bits"), F.col("_bit"))).alias("slot"), "total")
    if chunks.where("not _plain").isEmpty():
        return ranked
    return ranked.unionByName(_shared_keys(placed(~F.col("_plain")).drop("_tree", "_at", "_bits", "_bit")).select(*ranked.columns))


def _shared_keys(rows: DataFrame) -> DataFrame:
    """Slots of the rows in chunks where keys repeat or are null, counted by key, start of the hash and hash."""
    rows = with_slots(rows.withColumn("_same", F.struct("tree", "_chunk", "key", "hash")), "_same", "_copy")
    chunk = ("tree", F.coalesce("_chunk", F.lit(0)), F.col("_chunk").isNull())
    salt = F.substring("hash", 1, SALT)
    leaves = stored(rows.groupBy("_same", "tree", "_chunk", "key", "hash").agg(F.count("*").alias("_n")).withColumn("_salt", salt))
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = leaves.groupBy("tree", "_chunk", "key", "_salt").agg(F.sum("_n").alias("_n")).withColumn(
        "_earlier", before(Window.partitionBy(*chunk).orderBy(F.col("key"), "_salt")))
    within = before(Window.partitionBy("tree", "key", "_salt").orderBy("hash"))
    parts = parts.select(F.struct("tree", "key", "_salt").alias("_part"), "_earlier")
    leaves = leaves.withColumn("_within", within).join(parts, F.struct("tree", "key", "_salt").eqNullSafe(F.col("_part")))
    leaves = leaves.select(F.col("_same").alias("_leaf"), (F.col("_earlier") + F.col("_within")).alias("_first"))
    return rows.join(leaves, F.col("_same").eqNullSafe(F.col("_leaf"))).withColumn(
        "slot", F.col("_before") + F.col("_first") + F.col("_copy"))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, RUN_BITS))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, F.shiftleft(i, RUN_BITS) + 1, 1 << RUN_BITS), ""), 256))


def slot_arrays(nodes: DataFrame) -> DataFrame:
    """Arrays of up to 4,096 nodes of (tree, slot, total, hash, item), with the levels above them.

    ``l0`` has the nodes and ``l1`` to ``l4`` what every eight below become; levels above a lone node of
    a whole tree are null.  ``top`` is the last node.
    """
    packed = F.array_sort(F.collect_list(F.struct("slot", "hash", "item")))
    out = nodes.groupBy("tree", F.shiftright("slot", BLOCK_BITS).alias("block"), "total").agg(packed.alias("nodes"))
    out = out.select("tree", "block", "total", F.col("nodes.hash").alias("l0"), F.col("nodes.item").alias("items"))
    for level in range(LEVELS):
        below = F.col(f"l{level}")
        more = below.isNotNull() & ((F.col("total") > 1 << BLOCK_BITS) | (F.size(below) > 1))
        out = out.withColumn(f"l{level + 1}", F.when(more, _parents(below)))
    return stored(out.withColumn("top", F.coalesce(*[F.col(f"l{k}") for k in reversed(range(LEVELS + 1))])[0]))


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """Slot arrays of whole trees, each tier holding the tops of the one before, up to one node a tree."""
    out = [slot_arrays(nodes)]
    while not out[-1].where(F.col("total") > 1 << BLOCK_BITS).isEmpty():
        upper = F.shiftright(F.col("total") - 1, BLOCK_BITS) + 1
        out.append(slot_arrays(out[-1].select("tree", F.col("block").alias("slot"), upper.alias("total"), F.col("top").alias("hash"),
                                              F.lit(None).cast("string").alias("item"))))
    return out


def _steps(i: Column) -> Column:
    """What stands left and right of a node and of those above it, within its slot array."""
    steps = []
    for level in range(LEVELS):
        nodes, at = F.col(f"l{level}"), F.shiftright(i, RUN_BITS * level)
        place = at.bitwiseAND(F.lit((1 << RUN_BITS) - 1))
        join = lambda start, size: F.array_join(F.slice(nodes, start, size), "")
        steps.append(F.when(F.col(f"l{level + 1}").isNotNull(), F.struct(
            join(at - place + 1, place).alias("left"), join(at + 2, (1 << RUN_BITS) - 1 - place).alias("right"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _below(arrays: DataFrame, above: DataFrame | None) -> DataFrame:
    """Join each slot array with the path from its top to the root; there is none above the root."""
    if above is None:
        return arrays.withColumns({"path": F.array().cast(PATH), "root": F.col("top"), "subroot": F.lit(None).cast("string")})
    return arrays.join(small_side(stored(above), most=BROADCAST_CHUNKS), ["tree", "block"])


def _paths(arrays: DataFrame) -> DataFrame:
    """The path of every node of slot arrays that were joined with theirs."""
    nodes = F.transform("l0", lambda h, i: F.struct(i.alias("i"), h.alias("hash"), F.get("items", i).alias("item"),
                                                    F.concat(_steps(i), F.col("path")).alias("path")))
    return explode_once(arrays.select("tree", "block", "subroot", "root", nodes.alias("n")), F.col("n"), "node").select(
        "tree", (F.shiftleft("block", BLOCK_BITS) + F.col("node.i")).alias("slot"), "node.hash", "node.item", "node.path", "subroot", "root")


def proofs(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang",
           key: str = "doc_id", found: Mapping[str, str] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

    ``found`` names, for fields whose values were read again somewhere else, the columns that hold them.
    ``folded_root`` is the root that follows from the values found and the row's proof, and ``verified`` tells
    whether it is the manifest's.  ``proof_sha256`` digests the proof: the other nodes of each run from the leaf
    to the root.  Keys are integers.  Null keys, null groups and null fields are allowed, rows that repeat are a
    leaf each, and other columns of the table are ignored.  A table without rows has no root and gives none.
    """
    read = {**{f: f for f in fields}, **(found or {})}
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                       F.col(key).cast("long").alias("key"), leaf([F.col(f) for f in fields]).alias("hash"),
                       (leaf([F.col(read[f]) for f in fields]) if found else F.lit(None).cast("string")).alias("seen"))
    rows = with_ranks(rows.withColumn("seen", F.nullif("seen", "hash")))
    lower = tiers(rows.select("tree", "slot", "total", "hash", F.struct("key", "seen").alias("item")))

    # The subroots are the nodes of one more tree; a table has one row for each group.
    subroots = lower[-1].select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("slot"),
                                F.count("*").over(Window.partitionBy()).alias("total"), F.col("top").alias("hash"), F.col("tree").alias("item"))
    above = None
    for arrays in reversed(tiers(subroots)):
        above = _paths(_below(arrays, above)).withColumn("block", F.col("slot"))
    above = above.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("hash").alias("subroot"), "root")
    for arrays in reversed(lower[1:]):
        above = _paths(_below(arrays, above)).select("tree", F.col("slot").alias("block"), "path", "subroot", "root")
    return _proved(_below(lower[0], above), key)


def _proved(arrays: DataFrame, key: str) -> DataFrame:
    """One row per leaf, its path digested and folded inside the array."""
    def proved(h: Column, i: Column) -> Column:
        item = F.get("items", i)
        return let(F.concat(_steps(i), F.col("path")), lambda path: F.struct(
            item["key"].alias(key), h.alias("leaf"),
            F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256).alias("proof_sha256"),
            F.aggregate(path, F.coalesce(item["seen"], h), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256)).alias("folded_root")))
    rows = explode_once(arrays.select("subroot", "root", F.transform("l0", proved).alias("n")), F.col("n"), "node")
    return rows.select(f"node.{key}", "node.leaf", "subroot", "root", "node.proof_sha256", "node.folded_root",
                       (F.col("node.folded_root") == F.col("root")).alias("verified"))
