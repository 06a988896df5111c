"""Column builders: every function returns a native Spark ``Column``."""

from slatewise.functions.codes import SLATE_TYPES, slate_type_name
from slatewise.functions.scoring import DEFAULT_WEIGHTS, double_count, line_points
from slatewise.functions.text import (
    collapse_spaces, file_stem, flip_name, full_name, short_source_title, slot_dk_id,
    strip_player_id,
)
from slatewise.functions.timefmt import (
    LOCAL_TZ, date_keys, local_date, parse_game_date, parse_iso_timestamp, settlement_date,
    to_local_time,
)
from slatewise.functions.numbers import points_per_thousand, to_number

__all__ = [
    "SLATE_TYPES", "slate_type_name", "DEFAULT_WEIGHTS", "double_count", "line_points",
    "collapse_spaces", "file_stem", "flip_name", "full_name", "short_source_title",
    "slot_dk_id", "strip_player_id", "LOCAL_TZ", "date_keys", "local_date",
    "parse_game_date", "parse_iso_timestamp", "settlement_date", "to_local_time",
    "points_per_thousand", "to_number",
]
