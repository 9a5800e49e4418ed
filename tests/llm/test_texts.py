"""Tokenisation against a reference encoder, page text, and the whole pipeline."""

import os
import random

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tripyard.llm import byte_bpe, page_text
from tripyard.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_match_the_reference_encoder(spark):
    tokens = byte_bpe.read_ranks(RANKS)
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, special_tokens={},
                                  mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    random.seed(3)
    alphabet = "ab e\n\t\x1c\x85\xa0​' 'st'll12٣é漢字🙂<|endoftext|>\x00\r.,"
    texts = ["".join(random.choices(alphabet, k=random.randrange(40))) for _ in range(2000)] + ["ab" * 20_000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    vocabulary = byte_bpe.ship_vocabulary(spark, RANKS)
    rows = docs.select("doc_id", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for row in rows.withColumn("text", byte_bpe.decode(F.col("ids"), vocabulary)).collect():
        text = texts[row["doc_id"]] or ""
        assert bytes(row["text"]).decode() == text
        assert memoryview(bytes(row["ids"])).cast("I").tolist() == reference.encode_ordinary(text)


def test_vocabulary_hash_is_minimal_and_perfect():
    tokens = byte_bpe.read_ranks(RANKS)
    table = byte_bpe.VocabularyHash(tokens)
    assert len(table.slots) == len(tokens) and all(table.rank(t) == i for i, t in enumerate(tokens))
    assert table.rank(b"no such token") is None


def test_article_text_only():
    html = """<!DOCTYPE html><title>t</title><script>var a = "</p><p>no";</script><header>top</header><nav>menu</nav>
        <div class="cookie-notice">cookies</div><article><h1>A &amp;  B</h1><p>one <b>two<br>three<p>four&nbsp;five</p>
        <!-- <p>no</p> --><div class="ad">buy</div><ul><li>x<li>y</ul><form>mail <input></form>
        <div id="comments"><p>reader</p></div>a < b</article><aside>side</aside><footer>&copy;</footer>"""
    assert page_text.Page(html).text() == "A & B\none two three\nfour five\nx\ny\na < b"
    assert page_text.Page("").text() == page_text.Page("<script>x").text() == ""
    assert page_text.Page("<p title='" + "x" * 100_000 + "<b " * 50_000).text() is not None
    assert page_text.Page("<div>" * 20_000 + "deep").text() == "deep"


def test_elements_around_the_article_are_read():
    story = "<p>A story that is longer than what stands around it.</p>"
    text = "A story that is longer than what stands around it."
    aside = '<div class="sidebar">side</div>'
    comments = '<ol class="comments">' + '<li class="comment"><article class="comment-body">A reader says a lot.</article>' * 9 + "</ol>"
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div id="x" class="post with-comments"', "form"):
        end = f"</{wrapper.split()[0]}>"
        assert page_text.Page(f'<{wrapper}><div class="has-banner">{story}</div>{aside}{end}').text() == text
        for inner in (story, f"<article>{story}</article>", f"<main>{story}</main>"):
            assert page_text.Page(f"<{wrapper}>{inner}{aside}{end}").text() == text
            assert page_text.Page(f"<nav><a>{'home ' * 99}</a></nav><{wrapper}>{inner}{comments}{end}").text() == text
        assert page_text.Page(f"<main><{wrapper}><article>{story}</article>{aside}{end}</main>").text() == text
    teasers = '<aside class="sidebar"><article>Read this too.</article></aside>'
    assert page_text.Page(f"{teasers}<main>{story}</main>{teasers}").text() == text


def test_article_sections_named_like_page_parts_are_read():
    page = "<body><nav>menu</nav><article><p>The story begins, and it is a long one.</p>{}<p>End.</p></article></body>"
    read = {
        '<h2 id="navigation">Navigation at sea</h2>': "Navigation at sea",
        '<section id="related-work"><h2>Related work</h2><p>Others <a href="/x">tried</a> it before.</p></section>':
            "Related work\nOthers tried it before.",
        '<div id="advertising-in-europe"><p>Prose on a market.</p></div>': "Prose on a market.",
        '<pre class="banner"><span class="comment"># a note</span> x = 1</pre>': "# a note x = 1",
    }
    for part, text in read.items():
        assert page_text.Page(page.format(part)).text() == f"The story begins, and it is a long one.\n{text}\nEnd."
    for part in ('<div id="related-posts"><h3>More</h3><ul><li><a>One story</a><li><a>Another</a></ul></div>',
                 '<section id="comments"><h2>Comments</h2><p>A reader says a lot.</p></section>',
                 '<div id="ad-slot-3">Buy this now</div>', '<p class="advert">Buy this now</p>',
                 '<div id="cookie-notice">We use cookies</div>', '<div id="navigation"><a>Back</a> | <a>On</a></div>'):
        assert page_text.Page(page.format(part)).text() == "The story begins, and it is a long one.\nEnd."


def test_site_template_goes_and_article_text_stays(spark):
    page = ("<body><div>Follow us everywhere</div><article><p>{}</p><div><b>Share this</b></div>"
            "<p>Written by the desk</p></article></body>")
    rows = [(i, f"https://a.example/{i}?x", page.format(f"story {i % 12}"), "old") for i in range(30)]
    rows += [(90, "https://b.example/1", page.format("alone"), "old"), (91, None, None, None), (92, "https://a.example/9", "", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string").withColumn("host", F.lit("own"))
    rows = page_text.main_text(pages).collect()
    found = {r["page_id"]: r["text"] for r in rows}
    assert rows[0].__fields__ == pages.columns and {r["host"] for r in rows} == {"own"}
    assert [found[i] for i in range(30)] == [f"story {i % 12}\nWritten by the desk" for i in range(30)]
    assert found[90] == "alone\nShare this\nWritten by the desk" and found[91] == found[92] == ""
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_templates_of_query_addresses_and_of_sections_go(spark):
    page = "<body><div>{}</div><p>story {}</p></body>"
    rows = [(f"https://q.example/index.php?id={i}", page.format("Follow us", i)) for i in range(12)]
    rows += [(f"https://s.example/news/{i}", page.format("News desk", i)) for i in range(12)]
    rows += [(f"https://s.example/{i}", page.format(f"unlike {i}", i)) for i in range(30)]
    rows += [("https://s.example/other/1", page.format("News desk", 1))]
    rows += [(f"https://t.example/one?utm_source={i}&fbclid=x#top", page.format("One page", 1)) for i in range(12)]
    found = {r["url"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert all(found[url] == f"story {i}" for i, (url, _) in enumerate(rows[:12]))
    assert all(found[url] == f"story {i}" for i, (url, _) in enumerate(rows[12:24]))
    assert all(found[url] == f"unlike {i}\nstory {i}" for i, (url, _) in enumerate(rows[24:54]))
    assert found["https://s.example/other/1"] == "News desk\nstory 1"
    assert all(found[url] == "One page\nstory 1" for url, _ in rows[55:])


def test_rows_without_or_with_repeated_ids_are_deduplicated(spark):
    rows = [(7, "one text of its own"), (7, "one text of its own"), (None, "nobody else says this here"), (5, "twice  told tale"),
            (None, "twice told tale"), (3, "twice told  tale"), (7, "another text under a used id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[5], rows[6]], key=str)


def test_pipeline_keeps_columns_and_decodes(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = docs.columns, docs.count()
        docs = stage(spark, docs, odd_tables)
        assert docs.columns == columns and 0 < docs.count() <= before
    final = corpus_pipeline.run(spark, odd_tables)
    assert final.count() == final.where("decodes_to_text").count() == docs.count()
