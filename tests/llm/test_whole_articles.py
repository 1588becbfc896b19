"""Articles whose body has a container of its own. All pages are made up for the test."""

import time

from pyspark.sql import functions as F

from viewlens.llm.html_text import extract_main_text, main_text

BODY = "<div class='body'><p>" + "long text " * 60 + "</p></div>"
LONG = ("long text " * 60).strip()


def test_headlines_and_endings_beside_the_body_stay(spark):
    rows = [
        ("http://a.b/1", f"<main><ul><li>other</ul><article><h1>Title</h1><nav>menu</nav>{BODY}<p>The end</article></main>", f"Title {LONG} The end"),
        ("http://a.b/2", f"<article><h1>Second</h1>{BODY}</article>", f"Second {LONG}"),
        ("http://c.d/1", f"<p>outside</p><main><h1>Title</h1>{BODY}<div class='ads'>buy</div></main>", f"Title {LONG}"),
        ("http://e.f/1", f"<section><h1>Title</h1><section>{BODY}</section></section><p>outside</p>", f"Title {LONG}"),
    ]
    pages = spark.createDataFrame([(i, url, html) for i, (url, html, _) in enumerate(rows)], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [text for _, _, text in rows]


def test_layout_names_and_forms_around_the_page_lose_no_article(spark):
    layouts = [
        f"<div class='site no-sidebar'>{BODY}</div>",
        f"<article class='post comment-open'>{BODY}</article>",
        f"<main class='content-with-sidebar'>{BODY}</main>",
        f"<form id=page><nav>menu</nav>{BODY}<div class='ad'>buy</div></form>",
        f"<div id='site-header-wrapper'>{BODY}</div>",
        f"{BODY}<div class='comments-area'>{BODY * 3}</div><form>your name</form><div class='cookie-notice'>ok</div>",
    ]
    pages = spark.createDataFrame([(i, f"http://host{i}.a/", html) for i, html in enumerate(layouts)], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [LONG] * len(layouts)


def test_quotes_in_tags():
    assert main_text("<p title=it's>Hello there</p><p title=it's>again") == "Hello there again"
    assert main_text("<p title=\"a > b\" data-x='1 > 0'>text") == "text"
    assert main_text('<p title="never closed>text') == "text"


def test_long_pages_take_time_in_proportion():
    pages = ["<p a='" * 13_000, "<p a=\"x' " * 9_000, "<" * 80_000, "<p =" * 20_000, "<!" * 40_000, "<a " + "= " * 40_000, "<div>" * 16_000]
    start = time.process_time()
    for page in pages:
        main_text(page)
    assert time.process_time() - start < 10


def test_repeated_rows_clashing_columns_and_odd_pages(spark):
    rows = [(1, "http://a.b/1", BODY), (1, "http://a.b/1", BODY), (2, None, None), (None, "x", ""), (3, "http://a.b/1", "long " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name in ("host", "agreed", "text", "votes"):
        pages = pages.withColumn(name, F.lit("clash"))
    got = sorted((r.page_id or 0, r.n_chars) for r in extract_main_text(pages).collect())
    assert got == [(0, 0), (1, len(LONG)), (1, len(LONG)), (2, 0), (3, 499_999)]
