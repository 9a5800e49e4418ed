"""Properties: results do not depend on partitioning; link extraction under random markup."""

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from tripyard.operators import links, marts, metrics, staging
from tripyard.sources.tables import read_raw_trips


def test_marts_do_not_depend_on_partitioning(spark, tables):
    raw = read_raw_trips(spark, tables)
    results = []
    for parts in (1, 7, 23):
        m = metrics.trip_metrics(staging.clean_trips(raw.repartition(parts)))
        results.append([sorted(tuple(r) for r in marts.monthly_analysis(m).collect()),
                        sorted(tuple(r) for r in marts.zone_pair_flows(m).collect()),
                        sorted(tuple(r) for r in staging.duplicate_trip_content(raw.repartition(parts)).collect())])
    assert results[0] == results[1] == results[2]


TITLE = links.YELLOW_TITLE

anchor = st.fixed_dictionaries({
    "title": st.sampled_from([TITLE, "Green Taxi Trip Records", TITLE.lower(), TITLE + " "]),
    "year": st.sampled_from([2019, 2023, 2024]),
    "suffix": st.sampled_from([".parquet", ".parquet ", ".PARQUET", ".csv"]),
    "quote": st.sampled_from(['"', "'"]),
    "title_first": st.booleans(),
    "upper_tag": st.booleans(),
    "extra": st.sampled_from(["", ' class="file-link"', " data-x='1'"]),
    "hidden": st.sampled_from(["", "comment", "script"]),
    "amp": st.booleans(),
})


def render(a, i):
    href = f"https://h/yellow_tripdata_{a['year']}-{i % 12 + 1:02d}{'?a=1&b=2' if a['amp'] else ''}{a['suffix']}"
    q = a["quote"]
    attrs = [f"title={q}{a['title']}{q}", f"href={q}{html.escape(href, quote=False)}{q}"]
    if not a["title_first"]:
        attrs.reverse()
    tag = "A" if a["upper_tag"] else "a"
    text = f"<{tag} {attrs[0]}{a['extra']} {attrs[1]}>link {i}</{tag}><br>"
    if a["hidden"] == "comment":
        text = f"<!-- {text} -->"
    elif a["hidden"] == "script":
        text = f"<script>var s = '{text}';</script>"
    return href, text


@settings(max_examples=15, deadline=None)
@given(st.lists(anchor, min_size=1, max_size=12))
def test_link_extraction_matches_a_direct_reading(spark, anchors):
    pieces, expected = [], []
    for i, a in enumerate(anchors):
        href, text = render(a, i)
        pieces.append(text)
        if (a["hidden"] == "" and a["title"] == TITLE and href.endswith(".parquet")
                and any(str(y) in href for y in (2023, 2024))):
            expected.append(href)
    page = "<html><body>" + "\n".join(pieces) + "</body></html>"
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    got = [r["href"] for r in links.extract_links(pages, TITLE, [2023, 2024]).orderBy("position").collect()]
    assert got == expected
