"""Secrets in texts: known forms by pattern, unknown ones by sliding-window entropy.

Spans are (start, order, kind, end) in characters, end exclusive.  Everything is built-in column
arithmetic; texts without a candidate cost one pattern test each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.llm.text import let

#: Kind, pattern, group that must have a least length, and that length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character class, pattern of its strings, and bits per character from which a window is random: 99 of 100
#: windows of evenly drawn characters of the class reach them.
CLASSES = (
    ("digits", r"^[0-9]+$", 2.5),
    ("hex", r"^[0-9a-fA-F]+$", 2.9),
    ("one case", r"^(?=.*[0-9])([0-9a-z]+|[0-9A-Z]+)$", 3.4),
    ("letters", r"^(?=.*[a-z])(?=.+[A-Z])[^0-9]+$", 3.55),
    ("mixed", r"^(?=.*[0-9])(?=.*[A-Za-z]).+$", 3.6),
)
#: Strings that look random and are not secret: identifiers, placeholders, runs and paths.  Repeated groups are
#: possessive, or a very long string would exhaust the stack.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|sample|placeholder|x{6}|0{8}"
           r"|abcdefgh|01234567|12345678|/[a-z]+/[a-z]+/|^[a-z]++(?:[-_/][a-z]++)++$")

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _places(text: Column, pattern: str, kind: str, rank: int, accept) -> Column:
    """Spans of a pattern's matches that ``accept(match, number)`` takes; lengths between matches place them."""
    def placed(found: Column, between: Column) -> Column:
        ends = F.aggregate(
            F.sequence(F.lit(1), F.size(found)),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
            lambda s, i: let(s["at"] + F.length(F.get(between, i - 1)), lambda start: F.struct(
                (start + F.length(F.get(found, i - 1))).alias("at"),
                F.when(accept(F.get(found, i - 1), i - 1), F.concat(s["spans"], F.array(F.struct(
                    start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                    (start + F.length(F.get(found, i - 1))).alias("end"))))).otherwise(s["spans"]).cast(SPAN).alias("spans"))),
            lambda s: s["spans"])
        return ends
    matched = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                  lambda found: let(F.split(text, pattern), lambda between: placed(found, between)))
    return F.when(text.rlike(pattern), matched).otherwise(F.array().cast(SPAN))


def _surprise(count: Column) -> Column:
    """count * log2(count), 0 for none."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def top_entropy(string: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of any 20-character window of a string.

    The sum of ``count * log2(count)`` is kept from window to window: the character that leaves
    and the one that enters change one count each, so the work grows with the string's length.
    Shorter strings give null.
    """
    count = lambda part, char: F.size(F.filter(part, lambda c: c == char))

    def least(chars: Column) -> Column:
        first = F.slice(chars, 1, WINDOW)
        start = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda total, char: total + _surprise(count(first, char)))

        def step(state: Column, i: Column) -> Column:
            shared = F.slice(chars, i + 1, WINDOW - 1)
            less, more = count(shared, F.get(chars, i - 1)), count(shared, F.get(chars, i + WINDOW - 1))
            change = let(less, lambda n: _surprise(n) - _surprise(n + 1)) + let(more, lambda n: _surprise(n + 1) - _surprise(n))
            return let(state["total"] + change, lambda t: F.struct(t.alias("total"), F.least(state["least"], t).alias("least")))

        slides = F.when(F.length(string) > WINDOW, F.sequence(F.lit(1), F.length(string) - WINDOW)).otherwise(
            F.array().cast("array<int>"))
        return let(start, lambda s: F.aggregate(slides, F.struct(s.alias("total"), s.alias("least")), step, lambda state: state["least"]))

    return F.when(F.length(string) >= WINDOW, F.log2(F.lit(float(WINDOW))) - let(F.split(string, ""), least) / WINDOW)


def _random(string: Column, _: Column) -> Column:
    bits = F.lit(None).cast("double")
    for _name, pattern, least in reversed(CLASSES):
        bits = F.when(string.rlike(pattern), F.lit(least)).otherwise(bits)
    return F.coalesce(bits.isNotNull() & ~string.rlike(ALLOWED) & (top_entropy(string) >= bits), F.lit(False))


def _known(body: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a known form whose group is long enough."""
    return F.when(body.rlike(pattern), let(
        F.regexp_extract_all(body, F.lit(pattern), F.lit(group)),
        lambda v: _places(body, pattern, kind, rank, lambda _, i: F.length(F.get(v, i)) >= least),
    )).otherwise(F.array().cast(SPAN))


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known`` and ``random``: the spans of known forms and of high-entropy strings.

    A random string that overlaps a known form is left to it.  Null and empty texts have no spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = [_known(body, rank, *form) for rank, form in enumerate(PATTERNS)]
    out = docs.withColumn("known", F.array_sort(F.concat(*known)))
    found = _places(body, CANDIDATE, "entropy", len(PATTERNS), _random)
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return out.withColumn("random", F.filter(found, apart))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
