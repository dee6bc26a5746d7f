import html
import time

from clicktrail.llm.html_text import extract_pages, extract_text, read_blocks

# Pages made up for this test.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>x="</p><p>no</p>";</script></head>
<body class="with-sidebar"><nav><ul><li><a href="/">Home</a><li>News</ul></nav><!-- <p>no</p> --><div class="ad">Buy {n}</div>
<form><p>Name</p></form><aside>links {n}</aside><article><h1>Title &amp; {n}</h1><p><b>One  <i>t</i>wo<br>three
<p>Fo&#117;r &lt;p&gt;</p><section id="comments"><p>first! {n}</p></section></article><footer>&copy; {n}</footer>"""


def test_article_text(spark):
    rows = [(i, "http://A.example.org/x", PAGE.format(n=i), "clash") for i in range(4)]
    rows += [(9, None, None, ""), (9, "x", "", ""), (None, "http://b.example.org", "plain < text", ""), (10, "http://c", "<p>" * 3000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = {(r.page_id, r.url): r.text for r in extract_text(pages).collect()}
    assert len(out) == len(rows)
    for i in range(4):
        assert out[i, "http://A.example.org/x"] == f"Title & {i}\nOne two three\nFour <p>"
    assert out[9, None] == out[9, "x"] == out[10, "http://c"] == "" and out[None, "http://b.example.org"] == "plain < text"
    assert extract_text(pages.limit(0)).count() == 0


def test_unnamed_template_parts_go(spark):
    page = "<div class=q>{same}</div><div class=z><p>{own}</p></div>"
    rows = [(i, "http://a/", page.format(same="Call us now", own=f"Story {i}")) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(r.text for r in extract_text(pages).collect()) == sorted(f"Story {i}" for i in range(30))


def test_copies_of_a_page_are_no_template(spark):
    rows = [(i, "http://a/", "<div><p>Only story</p></div>") for i in range(3)]
    rows += [(i, "http://b/", f"<div>Call us</div><p>Story {max(i, 20)}</p>") for i in range(10, 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert out == {i: "Only story" if i < 3 else f"Story {max(i, 20)}" for i, *_ in rows}


def test_variation_outweighs_tags_and_names(spark):
    # Pages made up for this test.
    page = """<div class=cookie>We use cookies</div><article><p>Story {n}</p><div class=box>Sign up now</div>
    <div class=notice><p>Notice {n}</p></div><div class=search>Search here</div><div class=ad>Buy {n}</div></article>"""
    rows = [(i, "http://a/", page.format(n=i)) for i in range(20)] + [(20, "http://b/", page.format(n=20))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert out == {i: f"Story {i}\nNotice {i}" for i in range(20)} | {20: "Story 20\nSign up now"}


def test_pages_table(spark, sf001):
    rows = {r.page_id: r for r in extract_pages(spark, sf001).collect()}
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert len(rows) == len(pages)
    for page in pages:
        article = page.html[page.html.index("<article>") : page.html.index("</article>")]
        assert rows[page.page_id].text == "\n".join(p.text for p in read_blocks(article))
        assert html.unescape(article.split("<h1>")[1].split("</h1>")[0]).strip() == rows[page.page_id].text.split("\n")[0]


def test_broken_pages_take_linear_time():
    hard = ["<a " * 60_000, "<a \"" * 60_001, "<div>" * 40_000 + "text", "</p>" * 60_000, "<p>x" + "<b <i>" * 30_000, "<a href='" + "<" * 100_000]
    for page in hard:
        start = time.process_time()
        read_blocks(page)
        assert time.process_time() - start < 3, page[:20]
    assert [p.text for p in read_blocks("<p>one<p class=x<b>two</b></p>")] == ["one", "two"]
