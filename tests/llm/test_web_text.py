"""Main text of pages, made up for the tests or taken from the tables."""

from __future__ import annotations

import html
import re

from furrow.llm import queries, web_text

PAGE = """<!doctype html><html><head><title>No</title><style>p{{}}</style><script>if (a</p>b) x("<p>No</p>")</script></head>
<body class="has-sidebar"><header><a>No</a></header><nav><ul><li>No<li>No</ul></nav><div class=site-menu>No</div><!-- <p>No</p> -->
<article class="post"><header><h1>A &amp; B</h1></header><p>One <b>two<br>three&nbsp; four<p class='x > y'>Five&#8212;six<ul><li>seven<li>eight</ul>
<div class="share">No</div><aside>No</aside><form>No</form>{box}</article><section id="comments"><article class="comment"><p>No</p></article></section>
<div hidden>No</div><p>No</p><footer>No</footer></body>"""
TEXT = "A & B\n\nOne two three four\n\nFive—six\n\nseven\n\neight"


def test_page_parts():
    assert web_text.main_text(PAGE.format(box="")) == TEXT
    assert web_text.main_text("<main><p>a</main><p>b") == "a"
    assert web_text.main_text("plain <i>text</i> &lt;p&gt; &am") == "plain text <p> &am"
    assert web_text.main_text("<p>cut off <a href='x") == "cut off"
    assert web_text.main_text("<p>" * 3000 + "deep") == "deep"
    assert web_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_class_names_around_the_article_do_not_delete_it():
    for name in ("content has-sidebar", "no-comments", "widget"):
        assert web_text.main_text(f"<div class='{name}'><article><p>The article</p><div class=share>No</div></article></div><div class=sidebar><article>No</article></div>") == "The article"
        assert web_text.main_text(f"<div class='{name}'><main><p>The article</p></main></div>") == "The article"
    assert web_text.main_text("<main><p>The long article</p><div class=sidebar><article>No</article></div></main>") == "The long article"


LONG = "This sentence is long enough to count as the prose of an article."


def test_what_holds_the_prose_stays():
    for attributes in ("class='content has-sidebar'", "class='search-enabled'", "class=page-banner", "data-title='The hidden valley'", "class=hidden-gems", "style='display:none'"):
        assert web_text.main_text(f"<div {attributes}><p>{LONG}</p></div><div class=banner>No</div>") == LONG
        assert web_text.main_text(f"<main><div {attributes}><p>{LONG}</p></div></main>") == LONG
        assert web_text.main_text(f"<article {attributes}><p>{LONG}</p></article>") == LONG
    assert web_text.main_text(f"<main class=no-comments><p>{LONG}</p></main>") == LONG
    assert web_text.main_text(f"<div><p>{LONG}</p></div><div class=comment-list><p>{LONG} {LONG} {LONG}</p></div>") == LONG


def test_article_or_main_by_size():
    assert web_text.main_text(f"<main><p>{LONG}</p><article>More</article></main>") == f"{LONG}\n\nMore"
    assert web_text.main_text(f"<main><h1>Title</h1><article><p>{LONG}</p></article><p>No</p></main>") == f"Title\n\n{LONG}"


def test_article_on_many_pages_of_a_host_stays(spark):
    """The same body under several addresses is no template; a notice is one, also on a host with many pages."""
    body = f"<div class=text><p>{LONG}</p><div>{LONG} Again.</div></div>"
    rows = [(i, f"http://print.example/{i}", f"<div>View {i}</div>{body}") for i in range(6)]
    rows += [(i, f"http://big.example/{i}", f"<div>{LONG} {i} {LONG}</div>" + "<div>Our notice</div>" * (i % 100 == 0)) for i in range(6, 1000)]
    found = web_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert [texts[i] for i in range(6)] == [f"View {i}\n\n{LONG}\n\n{LONG} Again." for i in range(6)]
    assert all(texts[i] == f"{LONG} {i} {LONG}" for i in range(6, 1000))
    assert web_text.extract_main_text(found.select("page_id", "url", "text").limit(0), source="text").collect() == []


def test_very_long_page():
    deep = "<div>" * 3000 + "".join(f"<p>{LONG} {i}</p>" for i in range(40_000))
    assert web_text.main_text(deep).count("\n\n") == 39_999


def test_recurring_subtrees_go(spark, tmp_path):
    """Unmarked boxes that stand on every page of one host only are template there; repeated articles stay."""
    box, quote = "<div><p>Read our magazine</p></div>", "<p>A popular quote</p>"
    rows = [(i, f"http://a.example/{i}", f"<html><body><div><p>Menu of all</p></div><article><p>Text {i}</p>{quote}{box}</article>", 1) for i in range(8)]
    rows += [(i, f"http://b.example/{i}", f"<body><div>Menu of all</div><div>Text {i % 2}</div>", 1) for i in range(8, 16)]
    rows += [(16, None, None, 1), (17, "::", "", 1), (18, "http://c.example/", f"<article><p>x</p>{box}</article>", 1), (18, "http://c.example/", f"<article><p>x</p>{box}</article>", 1)]
    rows += [(i, f"http://d.example/{i}", f"<body><div>Menu of all</div><div>Text {i}</div>", 1) for i in range(19, 30)]
    found = web_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, Text int"))
    assert found.columns == ["page_id", "url", "Text", "text_"]
    texts = {r.page_id: r["text_"] for r in found.collect()}
    assert found.count() == len(rows)
    assert texts[3] == "Text 3\n\nA popular quote"
    assert texts[9] == "Menu of all\n\nText 1"  # two different pages only
    assert texts[16] == texts[17] == "" and texts[18] == "x\n\nRead our magazine"
    assert texts[20] == "Text 20"


def test_pages_of_a_table(spark, sf):
    sources = {r.page_id: r.html for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    rows = queries.page_texts(spark, sf).collect()
    assert len(rows) == len(sources)
    for r in rows:
        body = re.search(r"<article>(.*?)(?:</article>|$)", sources[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " , b.replace("<b>", ""))).split()) for b in re.split("</?(?:p|h1)>", body)]
        assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
