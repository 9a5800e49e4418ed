"""Finding monthly trip-file links in fetched listing pages.

Pages are raw HTML and need not be well-formed XML (Spark's ``xpath``
rejects a bare ``<br>``), so anchors are found with regular expressions on
the JVM: comments, script and style elements are blanked first, every
opening tag is extracted, the attributes of ``<a`` tags are read from left to
right in either quote style, and character references are decoded.  Filtering
and numbering happen inside each page's array.  Reading a page takes far longer
than moving it, so pages are dealt out to all tasks first: one file holds thousands.
"""

from __future__ import annotations

import datetime as _dt
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YELLOW_TITLE = "Yellow Taxi Trip Records"
FIRST_YEAR = 2009

_HIDDEN = r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)"
# Possessive groups: a tag is read once from left to right, however long it is.
_TAG = r"""<[A-Za-z][^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>"""
_ATTRIBUTE = r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?+"""
_ENTITY = r"&(#[0-9]{1,7}+;?|#[xX][0-9a-fA-F]{1,6}+;?|[A-Za-z][A-Za-z0-9]*+;?)"
# Some names also count without their semicolon, even at the start of a longer word.
_OPEN_NAMES = sorted((name for name in html5 if not name.endswith(";")), key=lambda name: (-len(name), name))
_OPEN_ENTITY = f"^({'|'.join(_OPEN_NAMES)})(.*)$"


def _attr(tag: Column, name: str) -> Column:
    """The value of a tag's first attribute of this name, decoded; null without one."""
    parts = [F.regexp_extract_all(F.substr(tag, F.lit(3)), F.lit(_ATTRIBUTE), F.lit(i)) for i in (1, 2, 3, 4)]
    at = F.array_position(F.transform(parts[0], F.lower), name).cast("int")
    value = F.concat(*(F.get(p, at - 1) for p in parts[1:]))
    # As an array's element the value is found once, not at each place where decoding refers to it.
    return F.when(at > 0, F.get(F.transform(F.array(value), decode_entities), F.lit(0)))


def _character(entity: Column) -> Column:
    """The character that a reference (without its ampersand) stands for; unknown names stay as written."""
    # The map is searched from its start, where the usual ones are.
    names = {name: html5[name] for name in ("amp;", "quot;", "lt;", "gt;", "apos;", "nbsp;")} | html5
    # One text instead of thousands of literals keeps planning short; it is turned into a map once.
    characters = F.str_to_map(F.lit("\x01".join("\x02".join(pair) for pair in names.items())), F.lit("\x01"), F.lit("\x02"))
    opening, rest = (F.regexp_extract(entity, _OPEN_ENTITY, i) for i in (1, 2))
    named = F.coalesce(F.try_element_at(characters, entity), F.concat(F.try_element_at(characters, opening), rest),
                       F.concat(F.lit("&"), entity))
    body = F.rtrim(entity, F.lit(";"))
    is_hex = F.lower(body).startswith("#x")
    code = F.when(is_hex, F.conv(F.substr(body, F.lit(3)), 16, 16)).otherwise(F.conv(F.substr(body, F.lit(2)), 10, 16))
    return (F.when(body.startswith("#"), F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))
            .otherwise(named))


def decode_entities(s: Column) -> Column:
    """Decode decimal, hexadecimal and named character references."""
    between = F.split(s, _ENTITY, -1)
    decoded = F.transform(F.regexp_extract_all(s, F.lit(_ENTITY), F.lit(1)), _character)
    joined = F.array_join(F.zip_with(between, decoded, lambda text, c: F.concat(text, F.coalesce(c, F.lit("")))), "")
    return F.when(s.contains("&"), joined).otherwise(s)


def wanted_years(start_year, as_of: _dt.date) -> list[int]:
    """Years to look for: the start year through ``as_of``'s year.

    A start that is not an integer from 2009 to this year falls back to last
    year in January to March and to this year afterwards.
    """
    try:
        start = int(start_year)
        if not FIRST_YEAR <= start <= as_of.year:
            raise ValueError
    except (TypeError, ValueError):
        start = as_of.year - 1 if as_of.month <= 3 else as_of.year
    return list(range(start, as_of.year + 1))


def extract_links(pages: DataFrame, title: str = YELLOW_TITLE, years: list[int] | None = None,
                  suffix: str = ".parquet") -> DataFrame:
    """Matching anchors per page: page_id, 1-based position among matches, href.

    An anchor matches when its title equals ``title`` exactly, its href
    contains any wanted year as a substring and ends with ``suffix``
    (case-sensitive, untrimmed).  Other page columns are carried along.
    """
    years = years or []
    visible = F.regexp_replace(F.col("html"), _HIDDEN, " ")
    # Every opening tag is read, so an anchor written inside another tag's value is none.
    tags = F.filter(F.regexp_extract_all(visible, F.lit(_TAG), F.lit(0)), lambda t: t.rlike(r"^<[aA][\s>/]"))
    anchors = F.transform(tags, lambda t: F.struct(_attr(t, "title").alias("title"), _attr(t, "href").alias("href")))

    def matches(a: Column) -> Column:
        href = a["href"]
        year_hit = F.lit(False)
        for y in years:
            year_hit = year_hit | href.contains(str(y))
        return F.coalesce((a["title"] == F.lit(title)) & href.endswith(suffix) & year_hit, F.lit(False))

    kept = F.filter(anchors, matches)
    extra = [c for c in pages.columns if c not in ("html", "page_id")]
    pages = pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_id")
    return (pages.select("page_id", *extra, F.posexplode(kept).alias("pos", "a"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("a.href").alias("href"), *extra))


def _strict_int(text: Column) -> Column:
    """A base-10 integer (surrounding blanks allowed, as Python's int); else null."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("int"))


def parse_file_name(file_name: Column) -> tuple[Column, Column]:
    """(year, month) from a name like yellow_tripdata_2024-07.parquet."""
    stem = F.replace(F.replace(file_name, F.lit("yellow_tripdata_"), F.lit("")), F.lit(".parquet"), F.lit(""))
    parts = F.split(stem, "-", -1)
    return _strict_int(F.try_element_at(parts, F.lit(1))), _strict_int(F.try_element_at(parts, F.lit(2)))


def file_manifest(links: DataFrame) -> DataFrame:
    """One row per distinct href: file_url, file_name (last '/' segment), year, month."""
    name = F.substring_index(F.col("file_url"), "/", -1)
    year, month = parse_file_name(F.col("file_name"))
    return (links.select(F.col("href").alias("file_url")).distinct()
            .withColumn("file_name", name)
            .select("file_url", "file_name", year.alias("year"), month.alias("month")))
