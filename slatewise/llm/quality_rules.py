"""Rule-based document quality: a table of thresholds compiled into one projection.

``measures`` describes a text and ``failed_rules`` compares that with the threshold table.  Both are
built-in column expressions over the row's own text, so a table of any size is judged in its scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.llm.text import let, words

WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "in", "is", "of", "that", "the", "to", "was", "with",
    "das", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "und",
    "dans", "de", "du", "est", "et", "la", "le", "les", "que", "une",
    "con", "el", "en", "los", "no", "por", "se", "un", "una", "y",
)

LONGEST_STOP_WORD = max(map(len, STOP_WORDS))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")

#: Measure, lowest and highest value of an acceptable document (None: no bound).
THRESHOLDS = (
    ("n_words", 20, None),
    ("mean_word_length", 1.5, 15.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
    ("repeated_word_ratio", None, 0.3),
)


def _covered(pairs: Column) -> Column:
    """Words covered by the windows whose hash stands next to an equal one in the sorted pairs."""
    count = F.size(pairs) - 1
    none = F.array().cast("array<int>")
    starts = F.array_sort(F.array_distinct(F.flatten(F.zip_with(
        F.slice(pairs, 1, count), F.slice(pairs, 2, count),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(none)))))
    return F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda s, at: F.struct(at.alias("last"), (s["total"] + F.least(F.lit(WINDOW), at - s["last"])).alias("total")),
        lambda s: s["total"])


def repeated_words(w: Column) -> Column:
    """Words of an array inside runs of eight words that occur twice or more in it."""
    windows = lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
    sorted_pairs = lambda found: F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeated = lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), let(sorted_pairs(found), _covered)).otherwise(0)
    return F.when(F.size(w) > WINDOW, let(let(F.transform(w, lambda x: F.xxhash64(x)), windows), repeated)).otherwise(0)


def _with_ratios(c: Column) -> Column:
    share = lambda part, whole: F.when(c[whole] > 0, c[part] / c[whole]).otherwise(0.0)
    ratios = {
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_ratio": share("n_stop_words", "n_words"),
        "duplicate_line_ratio": share("n_dup_lines", "n_lines"),
        "repeated_word_ratio": share("n_repeat_words", "n_words"),
    }
    return F.struct(*[c[n].alias(n) for n in COUNTS], *[v.alias(k) for k, v in ratios.items()])


def measures(text: Column) -> Column:
    """The counts and ratios of a text as one struct.

    A null or empty text has no words, lines or symbols and its ratios are 0.
    ``n_dup_lines`` counts lines with a word that equal an earlier line, and ``n_repeat_words``
    words inside runs of eight words that occur twice or more in the text.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stops = lambda w: F.size(F.filter(w, lambda x: (F.length(x) <= LONGEST_STOP_WORD) & F.lower(x).isin(*STOP_WORDS)))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        stops(w).cast("long").alias("n_stop_words"))
    of_lines = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    symbols = F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))
    counts = let(let(words(text), of_words), lambda a: let(let(lines, of_lines), lambda b: F.struct(
        *[a[n].alias(n) for n in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
        *[b[n].alias(n) for n in ("n_lines", "n_dup_lines")], symbols.cast("long").alias("n_symbols"))))
    return let(counts, _with_ratios)


def failed_rules(found: Column, thresholds=THRESHOLDS) -> Column:
    """Names of the thresholds that the measures break, in the table's order; empty: a good document."""
    failed = []
    for name, low, high in thresholds:
        outside = F.lit(False) if low is None else found[name] < low
        outside = outside if high is None else outside | (found[name] > high)
        failed.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*failed))


def good_documents(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    return docs.where(let(measures(F.col("text")), lambda m: F.size(failed_rules(m, thresholds)) == 0))
