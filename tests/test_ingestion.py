"""Link extraction, file names, ledger transitions and schema drift."""

import datetime as dt
from html import unescape
from html.entities import html5

import pytest
from pyspark.sql import functions as F
from tripyard.operators import links
from tripyard.schemas import LEDGER

# A made-up listing page with the quirks real pages have.
PAGE = """<html><head><script>var a = '<a title="Yellow Taxi Trip Records" href="/s/yellow_tripdata_2024-09.parquet">';</script>
<style>a[title="Yellow Taxi Trip Records"] {}</style></head><body><br>
<!-- <a title="Yellow Taxi Trip Records" href="https://h/yellow_tripdata_2024-08.parquet">old</a> -->
<A TITLE="Yellow Taxi Trip Records" HREF="https://h/yellow_tripdata_2024-01.parquet">Jan</A>
<a href='https://h/yellow_tripdata_2024-02.parquet' class="x" title='Yellow Taxi Trip Records'>Feb</a>
<a title="Yellow Taxi Trip Records" href="https://h/yellow_tripdata_2024-03.parquet ">trailing space</a>
<a title="Yellow Taxi Trip Records" href="https://h/yellow_tripdata_2024-04.PARQUET">upper</a>
<a title="Yellow Taxi Trip Records" href="https://h/yellow_tripdata_2024-05.csv">csv</a>
<a title="Green Taxi Trip Records" href="https://h/green_tripdata_2024-01.parquet">green</a>
<a title="Yellow Taxi Trip Records" href="https://h/yellow_tripdata_2019-01.parquet">old year</a>
<a title="Yellow Taxi Trip Records" href="https://h/get?f=yellow_tripdata_2024-06.parquet&amp;x=1&amp;y=.parquet">amp</a>
<a title="Yellow Taxi Trip Records" href="https://h/yellow_tripdata_2024-01.parquet">repeat</a>
</body></html>"""


def test_extract_links_handles_quirks(spark):
    pages = spark.createDataFrame([(7, "u", PAGE)], "page_id long, url string, html string")
    got = [(r["position"], r["href"]) for r in
           links.extract_links(pages, links.YELLOW_TITLE, [2023, 2024]).orderBy("position").collect()]
    assert got == [(1, "https://h/yellow_tripdata_2024-01.parquet"),
                   (2, "https://h/yellow_tripdata_2024-02.parquet"),
                   (3, "https://h/get?f=yellow_tripdata_2024-06.parquet&x=1&y=.parquet"),
                   (4, "https://h/yellow_tripdata_2024-01.parquet")]


def test_wanted_years():
    assert links.wanted_years(2023, dt.date(2026, 3, 1)) == [2023, 2024, 2025, 2026]
    assert links.wanted_years("", dt.date(2026, 1, 15)) == [2025, 2026]
    assert links.wanted_years("abc", dt.date(2026, 3, 31)) == [2025, 2026]
    assert links.wanted_years(None, dt.date(2026, 4, 1)) == [2026]
    assert links.wanted_years("x", dt.date(2026, 12, 1)) == [2026]
    assert links.wanted_years(2001, dt.date(2026, 6, 1)) == [2026]


def test_file_name_parsing(spark):
    names = ["yellow_tripdata_2023-07.parquet", "yellow_tripdata_2025.parquet", "yellow_tripdata_2025-07-v2.parquet",
             "yellow_tripdata_20x5-07.parquet", "yellow_tripdata_-.parquet"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    year, month = links.parse_file_name(F.col("file_name"))
    got = {r[0]: (r[1], r[2]) for r in df.select("file_name", year, month).collect()}
    assert got == {names[0]: (2023, 7), names[1]: (2025, None), names[2]: (2025, 7), names[3]: (None, 7),
                   names[4]: (None, None)}


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


T0 = dt.datetime(2026, 1, 1, 0, 0)


def _anchors_by_html_parser(page: str, title: str, years: list[int]) -> list[str]:
    """Matching hrefs of one page, read with the standard library's HTML parser."""
    from html.parser import HTMLParser

    found = []

    class Anchors(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag != "a":
                return
            a = {}
            for k, v in attrs:
                a.setdefault(k, v)
            href, t = a.get("href"), a.get("title")
            if (t == title and href is not None and href.endswith(".parquet")
                    and any(str(y) in href for y in years)):
                found.append(href)

    parser = Anchors(convert_charrefs=True)
    parser.feed(page)
    parser.close()
    return found


def test_extract_links_matches_an_html_parser_on_listing_pages(spark, tables):
    pages = spark.read.parquet(f"{tables}/listing_pages.parquet")
    years = [2023, 2024, 2025, 2026]
    got = {}
    for r in links.extract_links(pages, links.YELLOW_TITLE, years).collect():
        got.setdefault(r["page_id"], []).append((r["position"], r["href"]))
    for r in pages.select("page_id", "html").collect():
        want = _anchors_by_html_parser(r["html"], links.YELLOW_TITLE, years)
        assert [h for _, h in sorted(got.get(r["page_id"], []))] == want, r["page_id"]


def test_odd_anchors_match_an_html_parser(spark):
    title = links.YELLOW_TITLE
    tags = [f'<a title="{title}"href="a&#95;2024&#x20;&eacute;.parquet">', f"<A HREF=b2024.parquet TITLE='{title}'>",
            f"""<img alt='<a title="{title}" href="no2024.parquet">'>""", f"""<a data-x='title="{title}"' href="no2024.parquet">""",
            f'<a title="{title}" href="c2024&nosuch;&amp;.parquet" title="other">', "<a " + "x" * 200_000 + ">",
            f'<a\ntitle = "{title}"\nhref = "d2024.parquet"/>']
    rows = [(i, "u", tag + "text</a>") for i, tag in enumerate(tags)]
    found = links.extract_links(spark.createDataFrame(rows, "page_id long, url string, html string"), title, [2024])
    got = {i: [] for i, _, _ in rows}
    for r in found.orderBy("page_id", "position").collect():
        got[r["page_id"]].append(r["href"])
    assert got == {i: _anchors_by_html_parser(html, title, [2024]) for i, _, html in rows}


def test_every_entity_name_decodes_as_in_python(spark):
    texts = [f"a&{name}b" for name in html5] + ["&notit;", "&copycat", "&nosuch;", "?a=1&amp;b=2&c=3", "&#65;&#x42;", "&", "&;"]
    decoded = spark.createDataFrame([(t,) for t in texts], "t string").select("t", links.decode_entities(F.col("t"))).collect()
    assert {t: d for t, d in decoded} == {t: unescape(t) for t in texts}


def test_pages_of_one_file_are_read_by_several_tasks(spark):
    # Made-up pages.
    pages = spark.range(40).selectExpr("id AS page_id", "'<a title=\"T\" href=\"2024.parquet\">' AS html").coalesce(1)
    found = links.extract_links(pages, "T", [2024]).withColumn("task", F.spark_partition_id())
    assert found.count() == 40
    assert found.select("task").distinct().count() > 1
