"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import make_pages_df, random_text, read_parquet_rows
from tripmill.llm import queries
from tripmill.llm.main_text import consensus_paths, extract_main_text

BOILERPLATE_TEXT = random_text(200, "noise")
ARTICLE_TEXT = random_text(60, "story")

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "<html><body><nav>Home</nav></body></html>": "",
    "just  text, 1 < 2": "just text, 1 < 2",
    "<p>a<b>b</b>c<br>d\n\t e&nbsp;f &amp;lt; &#233;&#x1F600;<p>g<li>h": "abc d e f &lt; é😀 g h",
    "<title>t</title><SCRIPT>'</p><p>'</script><style>p{}</style>yes": "yes",
    "<!-- <p>no --><p title='a>b'>yes": "yes",
    f"""<header><h1>Site</h1></header><div class="cookie-notice">{BOILERPLATE_TEXT}</div>
        <div class="page has-sidebar"><article><header><h1>Title</h1>by us</header><p>{ARTICLE_TEXT}
        <div class="ad">{BOILERPLATE_TEXT}</div><form>Mail<input></form><p hidden>x</p>
        <p>End<span class="share">Share</span>.
        <section id="comments"><article><h1>Re</h1>{BOILERPLATE_TEXT}</article></section>
        <footer>Tags</footer></article>
        <aside>{BOILERPLATE_TEXT}</aside></div><div role="contentinfo">{BOILERPLATE_TEXT}</div>""": f"Title {ARTICLE_TEXT} End.",
    f"""<div><a href="/">{BOILERPLATE_TEXT}</a></div>
        <div class="x"><h1>Title</h1><div class="y"><p>{ARTICLE_TEXT}</p></div></div>""": f"Title {ARTICLE_TEXT}",
    f"<form><div class=layout-sidebar><main><p>{ARTICLE_TEXT}</main></div>Footnote</form>": ARTICLE_TEXT,
    f"<main><article><h1>Title</h1><p>{ARTICLE_TEXT}</article>"
    f"<div>{random_text(25, 'blurb')}</div></main>": f"Title {ARTICLE_TEXT}",
    f"<article><h1>Title</h1><div><div><div><div class=entry><p>{ARTICLE_TEXT}"
    "</div></div></div></div></article>": f"Title {ARTICLE_TEXT}",
    f"<table><tr><td class=menu>{BOILERPLATE_TEXT}<td class=text>{ARTICLE_TEXT}<td>Hi</table>": ARTICLE_TEXT,
    "<div><a>x</a> | <a>y</a> | <a>z</a></div><p>See <a>1</a>, <a>2</a>, <a>3</a>": "See 1, 2, 3",
    "<article><p>Sources<ul><li><a>x</a><li><a>y</a><li><a>z</a></ul></article>": "Sources x y z",
    f"<div class=col-8><p>{ARTICLE_TEXT}</div><div class=col-4><p>About us</div>": ARTICLE_TEXT,
    f"<div id=left><p>{ARTICLE_TEXT}</div><div id=right><p>About us</div>": ARTICLE_TEXT,
    f"<div>Welcome</div><div><h1>Title</h1><p>{ARTICLE_TEXT}</div><div>Imprint</div>": f"Title {ARTICLE_TEXT}",
    f"<table><tr><td>Welcome<tr><td><p>{ARTICLE_TEXT}<tr><td>Imprint</table>": ARTICLE_TEXT,
    f"<div class=part>{ARTICLE_TEXT}</div><p class=ad>Buy</p><div class=part>End</div>": f"{ARTICLE_TEXT} End",
    f"<div><div>{ARTICLE_TEXT}</div><div>End</div></div><div><div>Imprint</div></div>": f"{ARTICLE_TEXT} End",
    f"<div class=c9ad4f><p>{ARTICLE_TEXT}</div><div class=sidebar2>{BOILERPLATE_TEXT}</div>": ARTICLE_TEXT,
    f"<div class=storyBody><p>{ARTICLE_TEXT}</div><div class=readerComments>{BOILERPLATE_TEXT}</div>": ARTICLE_TEXT,
    f"<article><div class=entry-header><h1>Title</h1>by us</div><p>{ARTICLE_TEXT}": f"Title {ARTICLE_TEXT}",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
    "<p>x &#" + "9" * 5_000 + ";" + "<a " * 50_000: "x \ufffd",
    "<article>" + f"<p>{ARTICLE_TEXT}" * 3_000: " ".join([ARTICLE_TEXT] * 3_000),
}


def test_extracts_main_text_from_edge_case_pages(spark):
    urls = [
        None,
        "no scheme",
        *(f"http://host{i}/" for i in range(len(EXPECTED_TEXT_BY_HTML))),
    ]
    rows = [
        *zip(range(len(EXPECTED_TEXT_BY_HTML)), urls, EXPECTED_TEXT_BY_HTML),
        *[(None, "http://twice/", "<p>again")] * 2,
    ]
    texts = EXPECTED_TEXT_BY_HTML | {"<p>again": "again"}
    extracted_df = extract_main_text(make_pages_df(spark, rows)).select(
        "page_id", "url", "text", "n_chars"
    )
    expected = [
        (page_id, url, texts[markup], len(texts[markup]))
        for page_id, url, markup in rows
    ]
    assert_same_rows(collect_rows(extracted_df), expected)


def render_page_template(page_id: int, article: str) -> str:
    return f"""<div class="wrap"><div class="col-a n{page_id} item-{page_id}"><p>{article}</div>
        <div class="col-b"><p>{random_text(30, "about us")}</div></div>"""


def test_host_consensus_corrects_extraction_of_short_articles(spark):
    articles = {page_id: random_text(400, page_id) for page_id in range(8)}
    articles |= {8: "Short news.", 9: random_text(30, "as long as the blurb")}
    rows = [
        (page_id, f"http://NEWS.test/{page_id}", render_page_template(page_id, article))
        for page_id, article in articles.items()
    ]
    rows += [
        (10, "http://news.test/odd", f"<section>{ARTICLE_TEXT}"),
        (11, "http://alone.test/", render_page_template(0, "Short news.")),
    ]
    pages = make_pages_df(spark, rows)

    assert collect_rows(consensus_paths(pages)) == [
        ("news.test", 11, ["div.wrap/div.col-a.item"], [])
    ]
    actual = {
        row.page_id: (row.text, row.by_consensus)
        for row in extract_main_text(pages).collect()
    }
    assert actual == {
        **{page_id: (article, True) for page_id, article in articles.items()},
        10: (ARTICLE_TEXT, False),
        11: (random_text(30, "about us"), False),
    }


def test_host_consensus_keeps_tied_templates(spark):
    rows = [
        (n, "http://host/", f"<{tag}>{ARTICLE_TEXT}")
        for n, tag in enumerate(["section", "div"] * 2)
    ]
    paths = ["div", "section"]
    assert collect_rows(consensus_paths(make_pages_df(spark, rows))) == [
        ("host", 4, paths, paths)
    ]


def test_host_consensus_distinguishes_containers_by_class_number_or_id(spark):
    layouts = {"grid": ("class=col-8", "class=col-4"), "ids": ("id=left", "id=right")}
    articles = [*(random_text(400, seed) for seed in range(8)), "Short news."]
    cases = [
        (
            f"http://{host}/",
            f"<div {main_attr}><p>{article}</div><div {sidebar_attr}>{random_text(30, 'us')}",
            article,
        )
        for host, (main_attr, sidebar_attr) in layouts.items()
        for article in articles
    ]
    pages = make_pages_df(
        spark, [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
    )
    assert_same_rows(
        collect_rows(extract_main_text(pages).select("page_id", "text")),
        [(page_id, case[2]) for page_id, case in enumerate(cases)],
    )


def test_query_returns_article_element_text(spark, sample_dir):
    def extract_article(markup: str) -> str:
        content = re.search("(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", content)).split())

    expected = [
        (page_id, extract_article(markup))
        for page_id, _, markup in read_parquet_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        collect_rows(
            queries.page_main_text(spark, sample_dir).select("page_id", "text")
        ),
        expected,
    )


@pytest.mark.parametrize("operator", [consensus_paths, extract_main_text])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_pages_df(spark, [])).isEmpty()
