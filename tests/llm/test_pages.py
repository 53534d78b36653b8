"""Operators over web pages, on pages made up for the tests."""

from __future__ import annotations

from txn_analytics.llm.page_text import main_texts, read_page
from txn_analytics.llm.url_templates import Rule, judge_urls

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/")]


def test_rules_and_templates(spark):
    urls = {
        0: "https://A.Example.NET/en/1?x=/de/",
        1: "http://example.net/de/1",
        2: "http://notexample.net/en/1",
        3: "http://example.net",
        4: "http://example.org/a/b/c/d/e/f/g/h/i/j#top",
        5: "no scheme",
        6: None,
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, RULES).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("example.net", "/de/1", "net/", "block"),
        2: ("notexample.net", "/en/1", "net/", "block"),
        3: ("example.net", "", None, "allow"),
        4: ("example.org", "/a/b/c/d/e/f/g/h/i/j", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_a_small_blocked_section_does_not_block_its_siblings(spark):
    urls = [f"http://example.com/main/{i}" for i in range(140)] + [f"http://example.com/de/{i}" for i in range(8)]
    urls += [f"http://example.com/section{i % 26}/{i}" for i in range(52)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = judge_urls(pages, [Rule("block", "example.com/de/")]).collect()
    assert {r["path"] for r in judged if r["verdict"] == "block"} == {f"/de/{i}" for i in range(8)}
    templates = {r["path"].split("/")[1]: r["template"].split("/")[1] for r in judged}
    assert templates["de"] == "de" and templates["section1"] == "*"


def test_a_template_blocks_pages_without_a_rule_or_label(spark):
    host = "https://shop.test"
    rows = [(i, f"{host}/offers/{i}/buy", "block" if i % 5 else None) for i in range(100)]
    rows += [(100 + i, f"{host}/news/{i}/read", "allow" if i % 5 else None) for i in range(100)]
    rows += [(200 + i, f"{host}/about/{i}", None) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label string")
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(pages, [], label_col="label").collect()}
    assert verdicts == {i: "block" if i < 100 else "allow" for i in range(300)}


def test_main_text_without_boilerplate():
    page = """<!DOCTYPE html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body>
    <nav><a href="/">Menu</a></nav><div class="cookie-notice">Accept</div>
    <article><h1>Head&amp;line</h1><p>One <b>t</b>wo<br>three<p>four &lt;x&gt;<!-- no --><aside>Buy</aside>
    <ul><li>a<li>b</ul><form>Mail</form></article><div id=comments>First!</div><footer>(c)</footer>"""
    assert read_page(page)[0] == "Head&line One two three four <x> a b"
    assert read_page(None)[0] == read_page("")[0] == ""
    assert read_page("plain < text <b")[0] == "plain < text <b"


def test_branches_that_repeat_on_a_host_are_removed(spark):
    rows = [
        (i, f"http://h.org/{i}", f"<body><div class=top>Same slogan everywhere</div><div class=x><p>Story {i} of many</p></div>")
        for i in range(12)
    ]
    rows += [(99, "http://alone.org/", "<div class=top>Same slogan everywhere</div>"), (100, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["main_text"] for r in main_texts(pages).collect()}
    assert got == {**{i: f"Story {i} of many" for i in range(12)}, 99: "Same slogan everywhere", 100: ""}
    assert main_texts(pages.limit(0)).count() == 0


def test_names_around_and_inside_an_article_do_not_remove_it():
    story = "<h1>Title</h1><p>A long story about nothing at all</p>"
    text = "Title A long story about nothing at all"
    for page in (
        f'<div class="content-sidebar-wrap"><main>{story}</main><div class="sidebar">Buy</div></div>',
        f"<body><form id=search><nav>Menu</nav><article>{story}</article></form>",
        f'<form><div class="social-page"><div>{story}</div></div><div class="share">Share</div></form>',
        '<article><div class="post-header"><h1>Title</h1></div><p>A long story about nothing at all</p></article>',
        f'<article>{story}</article><div id="comments"><article class="comment">First!</article></div>',
    ):
        assert read_page(page)[0] == text, page


OTHERS = [
    '<div class="comments"><p>{}</p></div>',
    '<div class="ad"><p>{}</p></div>',
    "<aside><p>{}</p></aside>",
    "<form>{}<input></form>",
    '<nav><a href="/">{}</a></nav>',
    "<footer><p>{}</p></footer>",
    '<div class="cookie-notice">{}</div>',
]


def test_text_of_readers_and_advertisers_goes_however_long_it_is(spark):
    """Also where it differs from page to page, and on pages without an article."""
    for wrapper in ("<article>{}{}</article>", "<article>{}</article>{}", "<body><div>{}</div>{}</body>"):
        for length in (3, 60):
            rows = [
                (f"http://h{k}.org/{i}", wrapper.format(f"<h1>Story {i}</h1><p>It is told at length, {i} times</p>", other.format(f"other {i} " * length)))
                for k, other in enumerate(OTHERS)
                for i in range(12)
            ]
            pages = spark.createDataFrame(rows, "url string, html string")
            got = {(r["url"].split("/")[-1], r["main_text"]) for r in main_texts(pages).collect()}
            assert got == {(str(i), f"Story {i} It is told at length, {i} times") for i in range(12)}
            assert {read_page(page)[0] for _, page in rows} == {text for _, text in got}


def test_a_style_known_from_other_hosts_is_removed_from_a_single_page(spark):
    page = "<body><div class=top>Same slogan everywhere</div><div class=x><p>Story {} of many</p></div>"
    urls = [f"http://h{i % 3}.org/{i}" for i in range(12)] + ["http://alone.org/"]
    pages = spark.createDataFrame([(u, page.format(i)) for i, u in enumerate(urls)], "url string, html string")
    assert {r["main_text"] for r in main_texts(pages).collect()} == {f"Story {i} of many" for i in range(13)}


def test_unclosed_tags_take_time_in_proportion():
    page = "<p>text</p>" + "<a " * 400_000
    assert read_page(page)[0] == "text " + ("<a " * 400_000).strip()


def test_entropy_decides_inside_an_article(spark):
    def page(i):
        return (
            f'<article><div class="notice">Part {i} begins</div><p>Story {i} of many, told at length</p>'
            f"<div class=end>Thanks for reading</div></article><footer>Page {i}</footer>"
        )

    pages = spark.createDataFrame([(f"http://h.org/{i}", page(i)) for i in range(12)], "url string, html string")
    got = {r["main_text"] for r in main_texts(pages).collect()}
    assert got == {f"Story {i} of many, told at length" for i in range(12)}
