"""Hard negatives for contrastive training, by a secondary sort.

For every anchor the rows of its own label that score highest are its positives.  A hard negative of
a positive is a row of another label whose score lies in a window below the positive's.

Anchors are taken in blocks of bounded size.  Each task scores its rows against a block and keeps, per
anchor and window, only as many rows as the result can use, so few pairs are shuffled.  These pairs
are partitioned by anchor and sorted within partitions by (anchor, descending score, id); one pass over
them opens a window at each positive and emits the negatives that fall into it.  No anchor's pairs are
ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.text import stored

#: Anchors in a block, which every task holds (64 components take 26 MB), and those scored at a time.
BLOCK_ANCHORS, TILE = 50_000, 512
PAIR = "anchor long, score long, other_label boolean, id long"


def usable(rows: DataFrame) -> DataFrame:
    """The rows of (id, label, vector) without a null and with finite components only."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(
        "id is not null and label is not null and vector is not null").where(~bad)


def _matrix(vectors: pa.Array, grid: int, width: int | None = None) -> np.ndarray:
    """Vectors on the integer grid, cut or filled up with zeros to one width."""
    sizes = np.asarray(pa.compute.list_value_length(vectors), np.int64)
    values = np.floor(np.asarray(vectors.flatten(), np.float64) * grid)
    width = int(sizes.max(initial=0)) if width is None else width
    if len(sizes) and (sizes == width).all():
        return values.reshape(len(sizes), width)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, in single precision where that is exact."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64
    return a.astype(kind) @ b.astype(kind).T


class First:
    """The first ``size`` rows of each of many lists, by descending score and then by id."""

    def __init__(self, lists: int, size: int):
        self.size, self.least = size, np.full(lists, -np.inf)
        self.kept = [np.zeros(0, t) for t in (np.int64, np.float64, np.int64, np.int64)]
        self.offered: list[list[np.ndarray]] = []

    def offer(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Scores of one row per list and one column per id; minus infinity for those that don't count."""
        least = np.maximum(self.least[lists], np.finfo(scores.dtype).min)
        good = scores >= least[:, None]
        if good.sum() > 4 * self.size * len(lists) and scores.shape[1] > self.size:
            in_block = np.partition(scores, -self.size, axis=1)[:, -self.size]
            good &= scores >= in_block[:, None]
        at, column = np.nonzero(good)
        self.offered.append([lists[at], scores[at, column].astype(np.float64), ids[column], rows[column]])

    def settle(self) -> None:
        of, score, ids, rows = (np.concatenate(c) for c in zip(self.kept, *self.offered))
        order = np.lexsort((rows, ids, -score, of))
        of, score, ids, rows = (c[order] for c in (of, score, ids, rows))
        place = np.arange(len(of)) - np.searchsorted(of, of)
        self.kept = [c[place < self.size] for c in (of, score, ids, rows)]
        last = place == self.size - 1
        self.least[of[last]] = score[last]
        self.offered = []


def _search(rows: DataFrame, anchors: pa.Table, size: int, grid: int, windows: np.ndarray | None = None) -> DataFrame:
    """Each task's best pairs: positives of the anchors or, given windows of scores, negatives in them.

    ``windows`` has the bounds of each anchor's windows, (anchors, windows, 2).
    """
    names, labels = (np.asarray(anchors[c]) for c in ("id", "label"))
    matrix = _matrix(anchors["vector"].combine_chunks(), grid)
    n_lists = 1 if windows is None else windows.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, seen = First(len(names) * n_lists, size), 0
        for batch in batches:
            ids, other = np.asarray(batch["id"]), np.asarray(batch["label"])
            vectors = _matrix(batch["vector"], grid, matrix.shape[1])
            at, seen = np.arange(seen, seen + len(ids)), seen + len(ids)
            for start in range(0, len(names), TILE):
                part = slice(start, start + TILE)
                lists = np.arange(len(names))[part] * n_lists
                scores = _scores(matrix[part], vectors)
                same = labels[part, None] == other
                if windows is None:
                    scores[~same | (names[part, None] == ids)] = -np.inf
                    best.offer(lists, scores, ids, at)
                    continue
                scores[same] = -np.inf
                for w in range(n_lists):
                    low, high = windows[part, w, 0, None], windows[part, w, 1, None]
                    best.offer(lists + w, np.where((scores >= low) & (scores <= high), scores, -np.inf), ids, at)
            best.settle()
        of, score, ids, at = best.kept
        # A row in several windows of an anchor is one pair.
        _, once = np.unique(np.stack((of // n_lists, at)), axis=1, return_index=True)
        yield pa.RecordBatch.from_pydict({
            "anchor": names[of[once] // n_lists], "score": score[once].astype(np.int64),
            "other_label": np.full(len(once), windows is not None), "id": ids[once]})

    return rows.mapInArrow(run, PAIR)


def _emitted(negatives: int, low: int, high: int):
    """One pass over sorted pairs: a positive opens a window, and negatives go to the open windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for pair in batch.to_pylist():
                if pair["anchor"] != anchor:
                    anchor, windows = pair["anchor"], []
                score = pair["score"]
                if not pair["other_label"]:
                    windows.append([pair["id"], score, 0])
                    continue
                for window in windows:
                    positive, at, found = window
                    if found < negatives and low * at <= 100 * score <= high * at:
                        window[2] += 1
                        out.append((anchor, positive, found + 1, pair["id"], at, score))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
    return run


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, grid: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has id, label and vector; other columns are ignored.  Rows with a null in any of them or a
    component that is null or not finite take no part.  Components become ``floor(grid * x)`` and a score
    is the inner product, exact up to 2**53; a vector shorter than another counts as filled up with zeros.
    An anchor's positives are the first ``positives`` rows of its label with another id, by descending score
    and then by id.  The negatives of a positive are the first ``negatives`` rows of other labels that score
    from ``low`` to ``high`` percent of the positive's score.  Rows that repeat an id count each; of anchors
    that do, the one with the least label and vector is searched for.
    """
    rows = usable(rows)
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_a")).select("id", "_a.*")
    anchors = stored(anchors)
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    pairs = rows.sparkSession.createDataFrame([], PAIR)
    for block in range(blocks):
        searched = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        near = _search(rows, searched, positives, grid).withColumn("_place", F.row_number().over(order))
        near = stored(near.where(F.col("_place") <= positives))
        windows = _windows(searched, near.toArrow(), positives, low, high)
        pairs = pairs.unionByName(near.drop("_place")).unionByName(_search(rows, searched, negatives, grid, windows))
    # Equal scores are possible only at 0; there, too, a positive stands before its negatives.
    ordered = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "other_label", "id")
    return ordered.mapInArrow(_emitted(negatives, low, high), "anchor_id long, positive_id long, rank int, negative_id long, "
                              "positive_score long, negative_score long")


def _windows(anchors: pa.Table, near: pa.Table, most: int, low: int, high: int) -> np.ndarray:
    """Least and greatest score of the negatives of each anchor's positives; empty where there are fewer."""
    names = np.asarray(anchors["id"])
    order = np.argsort(names)
    of = order[np.searchsorted(names, np.asarray(near["anchor"]), sorter=order)] if len(names) else np.zeros(0, int)
    out = np.stack((np.full((len(names), most), np.inf), np.full((len(names), most), -np.inf)), axis=2)
    score = np.asarray(near["score"], np.int64)
    out[of, np.asarray(near["_place"]) - 1] = np.stack((-(-low * score // 100), high * score // 100), axis=1)
    return out
