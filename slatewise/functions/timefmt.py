"""Dates, instants and local wall time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Game days are Los Angeles dates.
LOCAL_TZ = "America/Los_Angeles"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_game_date(c: Column | str) -> Column:
    """``APR 09, 2031`` (any letter case) to a DATE; NULL when it does not parse."""
    text = F.initcap(F.lower(F.trim(_c(c))))
    return F.try_to_date(text, "MMM d, yyyy")


def to_local_time(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """A TIMESTAMP instant as wall time in ``tz`` (TIMESTAMP_NTZ).

    The instant is read in the session zone and converted from there, so the
    result does not depend on the session's zone setting.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(tz), _c(ts))


def local_date(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """The local calendar date of an instant."""
    return F.to_date(to_local_time(ts, tz))


def parse_iso_timestamp(c: Column | str, tz: str = LOCAL_TZ, whole_seconds: bool = False) -> Column:
    """ISO text such as ``2031-01-08T00:00:00.0000000Z`` (UTC) to local wall time.

    ``whole_seconds`` drops the fraction, as the feed's own helper does.
    """
    text = F.regexp_replace(F.trim(_c(c)), r"Z$", "")
    ntz = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSS][.SSSSSS][.SSS]"))
    ntz = F.coalesce(ntz, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    ntz = ntz.cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz)
    return F.date_trunc("second", local).cast("timestamp_ntz") if whole_seconds else local


def settlement_date(d: Column | str, today: Column | str) -> Column:
    """Money lines requested for ``today`` settle on the day before."""
    d, today = _c(d), _c(today)
    return F.when(d == today, F.date_sub(d, 1)).otherwise(d)


def date_keys(d: Column | str) -> dict[str, Column]:
    """ISO key, year, month and day parts, and the ``MM/DD/YYYY`` feed key."""
    d = _c(d)
    return {
        "date_key": F.date_format(d, "yyyy-MM-dd"),
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "feed_key": F.date_format(d, "MM/dd/yyyy"),
    }
