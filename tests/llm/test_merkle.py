"""Merkle manifests against a plain tree built from sorted rows."""

import hashlib

from pyspark.sql import functions as F

from slatewise.llm.merkle import proofs

FIELDS = ("doc_id", "lang", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The last node, and for each leaf what stands left and right of it on every level."""
    paths = [[] for _ in nodes]
    level = 0
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            at = i >> 3 * level
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            path.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        level += 1
    return nodes[0], paths


def expected(rows, found):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in names}
    root, upper = tree([subroots[g][0] for g in names])
    out = []
    for g, above in zip(names, upper):
        for (_, _, own, row), path in zip(sorted(groups[g], key=lambda r: r[:3]), subroots[g][1]):
            node = leaf(row[0], row[1], found(row[2]))
            for left, right in path + above:
                node = digest(left, node, right)
            out.append((row[0], own, subroots[g][0], root, digest(*[a + b for a, b in path + above]), node, node == root))
    return sorted(out, key=str)


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    docs = docs.withColumn("slot", F.lit("clash")).withColumn("seen", F.replace("text", F.lit("x"), F.lit("y")))
    return sorted([tuple(r) for r in proofs(docs, FIELDS, found={"text": "seen"}).collect()], key=str)


def changed(text):
    return text and text.replace("x", "y")


def test_every_proof_leads_to_the_root(spark):
    rows = [(i * 37 - 5000, ("en", "fr", None, "é")[i % 7 % 4], f"text {i} {'x' * (i % 2)}") for i in range(900)]
    assert manifest(spark, rows) == expected(rows, changed)


def test_trees_of_more_than_one_slot_array(spark):
    rows = [(i, "en" if i % 5000 else "fr", "x" if i % 100 == 0 else None) for i in range(9001)]
    assert manifest(spark, rows) == expected(rows, changed)


def test_repeated_and_null_keys_are_leaves_of_their_own(spark):
    rows = [(None, "en", f"t{i}") for i in range(30)] + [(7, "en", f"t{i % 4}") for i in range(30)] + [(i, "en", "") for i in range(20)]
    assert manifest(spark, rows) == expected(rows, changed)


def test_one_row_and_none(spark):
    assert manifest(spark, [(1, None, None)]) == expected([(1, None, None)], changed)
    assert manifest(spark, []) == []
