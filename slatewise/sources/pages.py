"""Parsers of landed HTML and text payloads: the vendor's projection page,
the site's result page and colon-separated history pages.

Every payload is one ``body`` string per row.  Parsing is regular-expression
and array work inside the row, so it runs in the scan stage with no shuffle.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.arrays import explode_once
from slatewise.functions.numbers import to_number
from slatewise.functions.text import flip_name

VENDOR_PLAYER_SCHEMA = ("ARRAY<STRUCT<player_name: STRING, team: STRING, "
                        "import_data: ARRAY<STRUCT<fpts: DOUBLE, slate: STRING, salary: INT>>>>")
VENDOR_SLATE_SCHEMA = "MAP<STRING, STRUCT<date: STRING, importId: STRING>>"

def _lines(text: Column) -> Column:
    return F.split(text, r"\r?\n", -1)


def page_scripts(body: str = "body") -> Column:
    """Script bodies inside the ``pag bdy`` section, in order (empty if absent)."""
    section = F.regexp_extract(F.col(body), r'(?s)<section class="pag bdy"[^>]*>(.*?)</section>', 1)
    return F.regexp_extract_all(section, F.lit(r"(?s)<script[^>]*>(.*?)</script>"), 1)


def with_page_scripts(pages: DataFrame) -> DataFrame:
    """Adds ``scripts`` and ``valid`` (at least three scripts)."""
    return (pages.withColumn("scripts", page_scripts("body"))
            .withColumn("valid", F.size("scripts") >= 3))


def vendor_players(pages: DataFrame) -> DataFrame:
    """Player objects of each valid page: script 2, line 2 (zero-based), after the first ``=``."""
    line = F.get(_lines(F.get(F.col("scripts"), 2)), 2)
    payload = F.regexp_replace(F.regexp_extract(line, r"^[^=]*=(.*)$", 1), r"[;\s]+$", "")
    valid = with_page_scripts(pages).where("valid")
    return explode_once(valid, F.from_json(payload, VENDOR_PLAYER_SCHEMA), "p").select(
        "page_id", F.col("request_date").alias("game_date"), "p")


def vendor_page_projections(pages: DataFrame) -> DataFrame:
    """Vendor projection per player: ``fpts`` of the first ``import_data`` element.

    Players with null or empty ``import_data`` give no row.
    """
    return (vendor_players(pages).where(F.size("p.import_data") > 0)
            .select("page_id", "game_date", F.col("p.player_name").alias("name"),
                    F.get(F.col("p.import_data"), 0)["fpts"].alias("projection")))


def vendor_page_slates(pages: DataFrame) -> DataFrame:
    """The page's slate list (script 1, line 4): name, date and import id ('All Games' is 0)."""
    line = F.get(_lines(F.get(F.col("scripts"), 1)), 4)
    payload = F.regexp_replace(F.regexp_extract(line, r"^\s*slates:\s*(.*)$", 1), r",\s*$", "")
    rows = (with_page_scripts(pages).where("valid")
            .select("page_id", F.explode(F.from_json(payload, VENDOR_SLATE_SCHEMA)).alias("slate_name", "s")))
    return rows.select(
        "page_id", "slate_name", F.try_to_date(F.col("s.date")).alias("slate_date"),
        F.when(F.col("slate_name") == "All Games", F.lit(0).cast("bigint"))
        .otherwise(to_number(F.col("s.importId"), "bigint")).alias("import_id"))


#: Entity names that are also read without a semicolon, longest first.
_OPEN_NAMES = sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)
_ENTITY = r"^(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;|" + "|".join(_OPEN_NAMES) + ")"
#: Code points 128 to 159 stand for the characters that Windows has there.
_WINDOWS = {str(n): bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)}


def _literal_map(values: dict[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "map<string,string>")


def _character(code: Column) -> Column:
    """The character of a code point (a decimal string)."""
    number = F.conv(code, 10, 10).cast("long")
    valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, number).otherwise(0xFFFD)), 8, "0")), "UTF-32")
    return F.coalesce(F.element_at(_literal_map(_WINDOWS), number.cast("string")), char)


def decode_entities(text: Column) -> Column:
    """Text with every named and numeric HTML entity as its character, a no-break space as a space."""
    def decoded(piece: Column) -> Column:
        found = F.regexp_extract(piece, _ENTITY, 0)
        name = F.regexp_replace(found, ";$", "")
        char = (F.when(found == "", F.lit("&")).when(name.rlike("^#[xX]"), _character(F.conv(F.substring(name, 3, 1 << 30), 16, 10)))
                .when(name.startswith("#"), _character(F.substring(name, 2, 1 << 30)))
                .otherwise(F.coalesce(F.element_at(_literal_map(html5), found), F.concat(F.lit("&"), found))))
        return F.concat(char, F.substr(piece, F.length(found) + 1))

    pieces = F.transform(F.split(text, "&"), lambda piece, i: F.when(i == 0, piece).otherwise(decoded(piece)))
    return F.replace(F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text), F.lit("\xa0"), F.lit(" "))


def pre_text(body: str = "body") -> Column:
    """Text inside the (possibly nested) ``pre`` elements, tags removed, entities decoded."""
    inner = F.regexp_extract(F.col(body), r"(?s)<pre[^>]*>(.*)</pre>", 1)
    return decode_entities(F.regexp_replace(inner, r"<[^>]*>", ""))


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """One row per player line of each result page.

    Lines of exactly 14 ``;``-separated fields remain; the first is the header
    and fields bind by its names.  ``Last, First`` names become ``First Last``.
    """
    rows = F.filter(F.transform(_lines(pre_text("body")), lambda l: F.split(l, ";", -1)),
                    lambda a: F.size(a) == 14)
    df = pages.select("page_id", rows.alias("_rows")).where(F.size("_rows") >= 2)
    header = F.get(F.col("_rows"), 0)
    df = df.select("page_id", header.alias("_h"),
                   F.explode(F.slice("_rows", 2, F.size("_rows") - 1)).alias("_r"))

    def safe_field(name):
        pos = F.array_position("_h", F.lit(name)).cast("int")
        return F.when(pos > 0, F.element_at("_r", F.when(pos > 0, pos).otherwise(1)))

    return df.select(
        "page_id", F.try_to_date(safe_field("Date"), "yyyyMMdd").alias("game_date"),
        flip_name(safe_field("Name")).alias("name"),
        to_number(safe_field("DK Pts"), "double").alias("dk_points"),
        to_number(safe_field("DK Salary"), "int").alias("salary"))


def history_records(pages: DataFrame) -> DataFrame:
    """One row per data line of each history page: page_id, line_no and a map
    from header field to text.

    Blank lines drop, each line's last (empty) field is cut and the last line is the header.
    """
    lines = F.filter(_lines(pre_text("body")), lambda l: F.trim(l) != "")
    cut = F.transform(lines, lambda l: F.slice(F.split(l, ":", -1), 1,
                                                 F.greatest(F.size(F.split(l, ":", -1)) - 1, F.lit(0))))
    df = pages.select("page_id", cut.alias("_lines")).where(F.size("_lines") >= 2)
    df = df.select("page_id", F.element_at("_lines", -1).alias("_h"),
                   F.posexplode(F.slice("_lines", 1, F.size("_lines") - 1)).alias("line_no", "_r"))
    # Fields beyond the header are ignored; a short line leaves the rest NULL.
    width = F.least(F.size("_h"), F.size("_r"))
    fields = F.map_from_arrays(F.slice("_h", 1, width), F.slice("_r", 1, width))
    return df.select("page_id", "line_no", fields.alias("fields"))
