"""Decoding of the site's numeric codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contest-type codes of a slate (draft group) and their names.
SLATE_TYPES = {
    70: "CLASSIC",
    73: "TIERS",
    81: "SHOWDOWN",
    112: "IN_GAME_SHOWDOWN",
}

#: Sport code of basketball in the results feed, and its name in the lobby.
BASKETBALL_CODE = 3
BASKETBALL_NAME = "NBA"


def slate_type_name(code: Column | str) -> Column:
    """Slate type name of a contest-type code; NULL for any other code."""
    code = F.col(code) if isinstance(code, str) else code
    pairs = []
    for key, name in SLATE_TYPES.items():
        pairs += [F.lit(key), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), code.cast("int"))


def known_slate_type(code: Column | str) -> Column:
    """True when the code is one of :data:`SLATE_TYPES`."""
    code = F.col(code) if isinstance(code, str) else code
    return code.cast("int").isin(list(SLATE_TYPES))
