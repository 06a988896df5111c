"""Text operators on small tables built here; all texts, names and keys in them are made up for the test."""

import math
import random
import string
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slatewise.llm import (
    decontaminate, html_blocks, html_extract, jaccard_join, license_scan, line_dedup, mixing, pitman_yor, quality_rules,
    secret_scan, shard_tree,
)

DOCS = "doc_id long, text string, source string, size int, shard string, mix string"


def numbered(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


#: Null and empty texts, a null id, a repeated row, exact and near copies, a text of one word.
TEXTS = [
    (1, numbered(0, 100)), (2, numbered(0, 100).upper()), (3, numbered(0, 99) + " other"), (4, numbered(500, 60)),
    (5, None), (6, ""), (7, " \n "), (None, numbered(700, 30)), (8, "one"), (8, "one"), (9, numbered(0, 100) + " " + numbered(900, 400)),
]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, ("a", "b", None)[n % 3], 7, "x", "y") for n, (i, t) in enumerate(texts)], DOCS)


def test_near_copies_join_and_one_stays(spark):
    found = {(r.doc_id, r.n_shingles): r.component_id for r in jaccard_join.similar_documents(table(spark)).collect()}
    assert found == {(1, 96): 1, (2, 96): 1, (3, 96): 1, (4, 56): 4, (5, 0): 5, (6, 0): 6, (7, 0): 7, (None, 26): None,
                     (8, 1): 8, (9, 496): 9}
    kept = jaccard_join.distinct_documents(table(spark))
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert kept.columns == table(spark).columns


def test_a_family_of_near_copies_equals_brute_force(spark):
    words = numbered(0, 60).split()
    texts = [(n, " ".join(f"x{n}" if n and i in {7 * n % 60, (11 * n % 60) * (n % 3 > 0)} else w for i, w in enumerate(words)))
             for n in range(25)]
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(58)} for i, t in texts}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(table(spark, texts), 3, 90).collect()}
    assert got == least


def test_items_are_found_inside_long_documents(spark):
    items = spark.createDataFrame([(1, numbered(20, 30)), (2, numbered(5000, 20)), (3, "too short"), (4, None)], "item_id int, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontaminate.leaked_documents(table(spark), items).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (9, 1)]
    clean = decontaminate.clean_documents(table(spark), items)
    assert clean.count() == len(TEXTS) - 4 and clean.columns == table(spark).columns


def test_later_runs_of_lines_go(spark):
    passage = numbered(0, 30) + "\n" + numbered(30, 30)
    docs = table(spark, [(1, "first\n" + passage), (2, "second\n" + passage + "\nend"), (3, numbered(0, 30)), (4, None)])
    got = {r.doc_id: (r.text, r.n_deleted) for r in line_dedup.without_repeats(docs).collect()}
    assert got == {1: ("first\n" + passage, 0), 2: ("second\nend", 2), 3: (numbered(0, 30), 0), 4: (None, 0)}


def covered_lines(texts):
    """Lines of each text inside a run of 50 words or more that stands at an earlier place too."""
    lines = [(i, n, line) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.split()]
    at = {(i, n): k for k, (i, n, _) in enumerate(lines)}
    out = set()
    for a in range(len(lines)):
        for b in range(a):
            size = 0
            while (a + size < len(lines) and lines[a + size][0] == lines[a][0] and lines[b + size][0] == lines[b][0]
                   and lines[a + size][2] == lines[b + size][2]):
                size += 1
            if sum(len(line.split()) for _, _, line in lines[a:a + size]) >= 50:
                out |= {lines[k][:2] for k in range(a, a + size)}
    assert len(at) == len(lines)
    return out


def test_repeated_runs_equal_brute_force(spark):
    draw = random.Random(8)
    pool = [numbered(100 * k, 5 + k % 13) for k in range(12)]
    texts = ["\n".join(draw.choice(("", pool[0], *pool)) if k % 9 else f"own {i} {k}" for k in range(draw.randrange(3, 40))) for i in range(40)]
    passage = "\n".join(pool[1:9])
    texts += [passage, "x\n" + passage + "\ny\n" + passage, "z " * 60, "z " * 60, None, "", passage * 400]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs int, first int")
    got = line_dedup.without_repeats(docs).collect()
    gone = covered_lines(texts[:-1])
    for row in got:
        if row.doc_id < len(texts) - 1:
            kept = [line for n, line in enumerate((texts[row.doc_id] or "").split("\n")) if (row.doc_id, n) not in gone]
            words = lambda lines: [line for line in lines if line.split()]
            assert words((row.text or "").split("\n")) == words(kept), row.doc_id
    assert len(got) == len(texts)


def test_quality_measures_and_verdicts(spark):
    good = "The cat and the dog went to the house that is in the old town of the king with a friend and a horse."
    texts = [(1, good), (2, "### $$$ " * 30), (3, "so it goes on " * 20), (4, None), (5, "a b")]
    rows = table(spark, texts).select("doc_id", quality_rules.measures(F.col("text")).alias("m"))
    m = {r.doc_id: r.m for r in rows.collect()}
    assert (m[3].n_words, m[3].n_repeat_words, m[2].n_symbols, m[4].n_words, m[4].stop_word_ratio) == (80, 80, 180, 0, 0.0)
    assert [r.doc_id for r in quality_rules.good_documents(table(spark, texts)).collect()] == [1]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    trees = [shard_tree.even_tree(n) for n in range(1, 14)]
    got = spark.range(3000).select(*[shard_tree.shard_of(F.col("id"), t).alias(f"s{len(t)}") for t in trees]).toPandas()
    for n in range(1, 13):
        moved = got[f"s{n}"] != got[f"s{n + 1}"]
        assert set(got[f"s{n + 1}"][moved]) == {n} and 0.6 < moved.mean() * (n + 1) < 1.4


def test_weights_divide_the_rows(spark):
    tree = [("a", "r", 0, 1.0), ("a", "r", 1, 3.0), ("b", "r", 2, 4.0)]
    counts = spark.range(8000).groupBy(shard_tree.shard_of(F.col("id"), tree).alias("shard")).count().collect()
    assert {r.shard: round(r["count"] / 1000) for r in counts} == {0: 1, 1: 3, 2: 4}


def test_slots_have_no_gaps(spark):
    rows = spark.range(4000).select("id", shard_tree.shard_of(F.col("id"), shard_tree.even_tree(4)).alias("shard"))
    got = shard_tree.with_slots(rows).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 800 < len(slots) < 1200


def test_the_mix_meets_its_targets(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"))
    sums = mixing.mixed(rows, F.lit(10).cast("long"), F.col("doc_id")).groupBy("source").agg(
        F.first("mix.target").alias("target"), F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken")).collect()
    # Weights 5, 2, 1 share 45,000; the first source stops at 20,000 and the others divide the rest by 2 to 1.
    assert {r.source: round(r.target) for r in sums} == {"a": 20000, "b": 16667, None: 8333}
    assert all(abs(r.taken - r.target) <= 5 for r in sums)


def test_secrets_are_placed_by_characters(spark):
    key = "q7Zp2Lx9Vt4Kc8Rb1Nw6Yd3Hs5"
    docs = table(spark, [(1, f"é password = \"hunter22\" and {key} end"), (2, "token=abc secret=abcdef"), (3, None), (4, "a" * 40)])
    got = {r.doc_id: (r.known, r.random) for r in secret_scan.with_secrets(docs).select(
        "doc_id", secret_scan.written(F.col("known")).alias("known"), secret_scan.written(F.col("random")).alias("random")).collect()}
    assert got == {1: ("assign:2:22", f"entropy:28:{28 + len(key)}"), 2: ("assign:10:23", ""), 3: ("", ""), 4: ("hex:0:40", "")}


def test_entropy_equals_brute_force(spark):
    text = "abcabcabcdefghijklmnopqrstuvwxyz0123"
    bits = lambda s: -sum(c / len(s) * math.log2(c / len(s)) for c in Counter(s).values())
    got = spark.createDataFrame([(text,)], "s string").select(secret_scan.top_entropy(F.col("s"))).first()[0]
    assert got == pytest.approx(max(bits(text[i:i + 20]) for i in range(len(text) - 19)))


def test_random_strings_of_every_alphabet_are_found(spark):
    # Random strings made up for the test.
    draw, digits, lower = random.Random(5), string.digits, string.ascii_lowercase
    kinds = {"digits": digits, "hex": digits + "ABCDEF", "one case": digits + lower, "letters": string.ascii_letters, "mixed": digits + string.ascii_letters}
    rows = [(k, "".join(draw.choices(chars, k=20))) for k, chars in kinds.items() for _ in range(200)]
    words = [("words", "Donaudampfschifffahrt"), ("words", "Einlichkeitverkeitach")]
    found = secret_scan.with_secrets(spark.createDataFrame(rows + words, "kind string, text string")).where(
        (F.size("random") > 0) | (F.size("known") > 0)).groupBy("kind").count().collect()
    assert {r["kind"] for r in found if r["count"] >= 190} == set(kinds) == {r["kind"] for r in found}


def test_licences_word_for_word_and_changed(spark):
    notice = ("Permission is hereby granted, free of charge, to any person getting a copy of this software and associated "
              "documentation files, to deal in the software without any restriction")
    docs = table(spark, [(1, "Under the MIT License, or the mit-license."), (2, notice), (3, "apache\nlicense"), (4, None), (5, "license apache")])
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.licences(docs).collect()}
    assert got == {1: (2, 2, 6, "mit", "mit"), 2: (0, None, None, "", "mit"), 3: (1, 0, 0, "apache", "apache"),
                   4: (0, None, None, "", ""), 5: (0, None, None, "", "")}


def test_words_of_a_notice_in_another_order_are_no_licence(spark):
    notice = next(iter(license_scan.NOTICES)).split()
    pairs = [" ".join(notice[i:i + 2]) for i in range(len(notice) - 1)]
    texts = [("a", " filler ".join(reversed(pairs))), ("b", "so " * 50 + " ".join(notice)), ("c", " ".join(notice[:12] + ["new", "words"] + notice[12:]))]
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    assert {r.doc_id: r.labels for r in license_scan.licences(docs).collect()} == {"a": "", "b": "mit", "c": "mit"}


def test_very_long_strings_are_scanned_in_time(spark):
    # Random strings made up for the test.
    draw = random.Random(6)
    texts = [(1, "Ab-c-def-" * 50_000), (2, "".join(draw.choices(string.ascii_letters, k=200_000))), (3, "".join(draw.choices("ab", k=1_000_000)))]
    begin = time.monotonic()
    found = secret_scan.with_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: len(r.random) for r in found} == {1: 0, 2: 1, 3: 0}
    assert time.monotonic() - begin < 60


def test_language_model_beats_smoothed_counts_on_held_out_texts(spark):
    texts = [(i, " ".join(("the red fox" if (i + k) % 2 else "une belle maison") for k in range(10)) + f" name{i}") for i in range(300)]
    rows = pitman_yor.scored(table(spark, [*texts, (1000, None), (1001, "")])).collect()
    held = [r for r in rows if r.held_out and r.n_tokens > 1]
    assert len(rows) == 302 and {r.n_tokens for r in rows} == {32, 1}
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    counts = Counter(w for i, t in texts for w in [*t.split(), ""] if not next(r.held_out for r in rows if r.doc_id == i))
    counts[""] += sum(not r.held_out for r in rows if r.doc_id >= 1000)
    total, one = sum(counts.values()), next(r for r in rows if r.doc_id == 0)
    norm = math.log10(total + 0.1 * (len(counts) + 1))
    assert one.base_score == pytest.approx(sum(math.log10(counts[w] + 0.1) - norm for w in [*texts[0][1].split(), ""]))


def test_language_model_tells_preceding_words_apart(spark):
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    # Both orders have the same words, and the same last letter before each of them.
    texts = [(i, "the fix blue fax " * 5) for i in range(100)] + [(held[0], "the fix blue fax " * 5), (held[1], "the fax blue fix " * 5)]
    score = {r.doc_id: r.score for r in pitman_yor.scored(table(spark, texts)).where("held_out").collect()}
    assert score[held[0]] > score[held[1]] + 10


def test_parts_of_a_range_follow_all_its_occurrences(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "PART_ROWS", 50)
    counts = spark.createDataFrame([(0, 30), (0, 30), (0, 30), (1, 30)], "range int, n long")
    assert {r.range: r.parts for r in pitman_yor.range_parts(counts).collect()} == {0: 2, 1: 1}


def test_main_text_of_pages(spark):
    body = "<p>A first long paragraph of the story, with &eacute; and &amp; signs.<p>Second\n part of it, which is also long enough."
    pages = [(1, "u", f"<body><nav><a href='/'>Home</a></nav><article><h1>Title of it</h1>{body}</article><footer>(c) us</footer></body>"),
             (2, "u", f"<div class='menu'><a href='/'>Home</a></div><div class='content'><h1>Title of it</h1>{body}</div>"
                      "<div class='comments'><p>Nice one, thanks for it.</p></div>"), (3, None, None), (4, "u", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    want = "Title of it\nA first long paragraph of the story, with é and & signs.\nSecond part of it, which is also long enough."
    assert {r.page_id: r.text for r in html_extract.with_main_text(df).collect()} == {1: want, 2: want, 3: "", 4: ""}


@pytest.mark.parametrize("page", [
    "<head><title>T</title><body><p>Shown</p>", "<head><title>T</title><meta name=a><div>Shown</div>",
    "<head><title>T</title><a href='/'>Shown</a>", "<head><title>T</title>\nShown", "<head><noscript><img></noscript><title>T</title></head><p>Shown"])
def test_a_head_without_end_tag_ends_where_the_page_begins(page):
    assert [text for text, _ in html_blocks.Blocks(page).found] == ["Shown"]


@pytest.mark.parametrize("make", [
    jaccard_join.similar_documents, jaccard_join.distinct_documents, line_dedup.without_repeats, license_scan.licences,
    mixing.mixture, pitman_yor.scored, quality_rules.good_documents, secret_scan.with_secrets])
def test_empty_tables_give_empty_results(spark, make):
    assert make(table(spark, [])).count() == 0
