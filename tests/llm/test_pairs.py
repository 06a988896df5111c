"""Hard negatives and near copies against comparisons of all pairs."""

import math
import random
import time

import pytest
from pyspark.sql import functions as F

from slatewise.llm import hard_negatives, jaccard_join, minhash_dedup
from slatewise.llm.text import stored

VECTORS = "id long, label int, vector array<double>, score string"


def brute_force(rows, positives=5, negatives=3):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows)
        near = [(i, -s) for s, i, other in scored if other == label and i != anchor][:positives]
        for positive, top in near:
            found = [(i, -s) for s, i, other in scored if other != label and 50 * top <= -100 * s <= 95 * top][:negatives]
            out += [(anchor, positive, n + 1, i, top, s) for n, (i, s) in enumerate(found)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    draw = random.Random(3)
    # Few distinct values make ties; some scores are zero or negative.
    rows = [(i, draw.randrange(3), [draw.choice((-0.5, 0.0, 0.25, 1.0)) for _ in range(4)], "x") for i in range(200)]
    rows += [(200, None, [1.0] * 4, "x"), (210, 1, None, "x"), (220, 1, [1.0, None, 1.0, 1.0], "x"), (None, 1, [1.0] * 4, "x"),
             (230, 1, [float("nan")] * 4, "x"), (240, 1, [float("inf")] * 4, "x"), (250, 1, [], "x"), (260, 2, [1.0, 0.5], "x")]
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)


def test_no_anchors_give_no_negatives(spark):
    df = spark.createDataFrame([(1, 1, [1.0], "x")], VECTORS)
    assert hard_negatives.hard_negatives(df, F.col("id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0


def test_near_copies_equal_all_pairs(spark):
    draw = random.Random(4)
    base = [[f"w{n}x{i}" for i in range(80)] for n in range(4)]
    texts = [(i, " ".join(f"e{i}" if draw.random() < 0.012 * (i % 4) else w for w in base[i % 3])) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "one"), (63, "one"), (64, " ".join(base[3] * 200)), (65, texts[0][1]), (65, texts[0][1]), (None, "lone one here")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, band int, component int")
    shingles = lambda w: {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if w else set()
    sets = [(i, shingles((t or "").split())) for i, t in texts]
    least = [i for i, _ in sets]
    for _ in range(6):
        for n, (_, a) in enumerate(sets):
            for m, (_, b) in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b) and least[m] is not None:
                    least[n] = min(least[n], least[m])
    got = minhash_dedup.near_duplicates(docs, 3, 85).collect()
    want = [(i, len(s), c, i == c) for (i, s), c in zip(sets, least)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_pairs_are_given_up_by_posterior_probability():
    most = minhash_dedup.most_differences(0.85)
    assert most == sorted(most) and all(d / (64 * (k + 1)) > 0.075 for k, d in enumerate(most))
    assert minhash_dedup.most_differences(0.85, 0.01)[-1] < most[-1] < minhash_dedup.most_differences(0.5)[-1]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_tables_without_words(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert [tuple(r) for r in minhash_dedup.near_duplicates(df).collect()] == [(i, 0, i, True) for i, _ in docs]


def test_prefixes_go_only_to_shingles_of_several_components(spark):
    heads = spark.createDataFrame([(1, 10, [5, 6, 7]), (2, 10, [5, 6]), (3, 20, [7, 8])], "group long, component long, prefix array<long>")
    found = jaccard_join.meeting_points(heads).collect()
    assert sorted((r.group, r.shingle, r.prefix) for r in found) == [(1, 7, [5, 6, 7]), (3, 7, [7, 8])]


def test_stored_tables_leave_no_shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {n for n in disks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in n}
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = files()
    table = stored(counts)
    left = time.time() + 20
    while files() - before and time.time() < left:
        time.sleep(0.2)
    assert not files() - before
    assert table.count() == counts.count() == 7
