"""Column builders over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.session import ensure_rdd_checkpoint_dir

#: White space between words: space and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"

#: Largest table, in rows, that a join may copy to every executor (two long columns: 16 MB).
BROADCAST_ROWS = 1_000_000

#: Whether a query removes its shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column) -> Column:
    """The runs of characters between white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it.

    A column that a higher-order function reads is otherwise computed again for each element.
    """
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """A digest that stands for a text in joins, so that null or repeated ids do no harm."""
    return F.md5(F.coalesce(text, F.lit("")))


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of the distinct runs of ``size`` words of a text, case aside; none if it is shorter."""
    runs = lambda h: F.when(F.size(h) >= size, F.transform(
        F.sequence(F.lit(1), F.size(h) - (size - 1)), lambda i: F.xxhash64(F.slice(h, i, size))))
    hashes = F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))
    return F.coalesce(F.array_distinct(let(hashes, runs)), F.array().cast("array<bigint>"))


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and go on from there.

    What was shuffled to make it is as large again and no longer needed, so it leaves the disks at once.
    """
    conf = df.sparkSession.conf
    ensure_rdd_checkpoint_dir(df.sparkSession)
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A query takes the setting over when it is made, not when it runs.
        return df.select("*").checkpoint()
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def small_side(df: DataFrame, rows: int | None = None, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast only when a count shows that it is small.

    Tables with wide rows need a lower bound than ``BROADCAST_ROWS``.
    """
    return F.broadcast(df) if (df.count() if rows is None else rows) <= most else df
