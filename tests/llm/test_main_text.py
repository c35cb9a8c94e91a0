"""Tests for main text extraction. All pages, including their notices and reader comments, are synthetic."""

import pytest

from chartloom.llm.jobs import page_articles
from chartloom.llm.main_text import extract_main_text, vote_on_paths
from chartloom.llm.markup import Page
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_text,
    add_conflicting_columns,
)
from tests.support import collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_page_text(markup: str) -> str:
    page = Page(markup)
    return page.text_at(page.best_path() or "")


@pytest.mark.parametrize(
    "markup, text",
    [
        ("plain  text", "plain text"),
        ("<p>a<b>b</b>c<br>d</p><p>e\n\tf", "abc d e f"),
        ("<p>1 < 2 &amp;amp; &lt;b&gt; &#233;&#x41; &copy", "1 < 2 &amp; <b> éA ©"),
        (
            '<p title="a>b">x</p><script>if (a<b) t="</p>"</script><!-- <p>no</p> --><STYLE>p{}</STYLE>',
            "x",
        ),
        (
            "<title>no</title><nav>no</nav><main><p>x</p><aside>no</aside><form>no</form></main><footer>no",
            "x",
        ),
        (
            '<article><h1>T</h1><div class="ad-slot">no</div><p>x<span hidden><span>no</span>no</span>y',
            "T xy",
        ),
        (
            "<article><header><h1>T</h1><p>by nobody</p></header><div><p>x</p></div></article>",
            "T x",
        ),
        (
            '<article><p>x</p><section id="comments"><article><p>a long reader comment</p></article></section>',
            "x",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>body</p><div class="sideBar">no</div></div></form>',
            "T body",
        ),
        (
            '<div><p>see <a href="/">this</a></p><ul><li><a href=a>no</a><li><a href=b>no</a></ul></div>',
            "see this",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            "a b c d e",
        ),
        ('<nav>no</nav><div class="cookie-notice">no</div><footer>no</footer>', ""),
        ('<p>cut off <a href="', "cut off"),
        ("</div></p>x<svg/>y", "xy"),
        (
            '<form><nav>no</nav><div class="story"><h2>T</h2><p>x</p></div><footer>no</footer></form>',
            "T x",
        ),
        (
            '<div class="layout sidebar-right"><article><h2>T</h2><p>x</p></article><aside>no</aside></div>',
            "T x",
        ),
        (
            '<a href=#x>no</a><div class="two-col-sidebar"><div>x</div><div class="sidebar">no</div></div>',
            "x",
        ),
        (
            '<article></article><div class="sidebar"><nav>no</nav><article>a long teaser</article></div>',
            "",
        ),
        (
            '<form><p>no</p><button>no</button></form><div class="sidebar"><p>no</p></div>',
            "",
        ),
        ('<article class="post comments-open"><p>x</p></article>', "x"),
        (
            '<article><h1>T</h1><h2 id="side-effects">Side effects</h2><h2 class="share">no</h2>',
            "T Side effects",
        ),
        (
            '<article><pre><code>x = 1 <span class="token comment"># one</span></code></pre></article>',
            "x = 1 # one",
        ),
        (
            "<article><header><h2>T</h2><p>by nobody</p></header><p>x</p></article>",
            "T x",
        ),
        (
            '<article><h1>T</h1><p>x</p></article><div id="comments"><h1>Comments</h1><p>a long one</p></div>',
            "T x",
        ),
        ("<p>a <button><div>no</div></button> b<svg><title/>no</svg> c</p>", "a b c"),
        (
            '<article>x<ol class="commentlist"><li>no</ol><ins class="adsbygoogle">no</ins><div id="respond">no',
            "x",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract_page_text(markup) == text


LINK_LIST_HTML = "<ul><li><a href=a>one</a><li><a href=b>two</a></ul>"


@pytest.mark.parametrize(
    "inner, text",
    [
        (
            '<section id="side-effects"><h2>Side effects</h2><p>Rare.</p></section>',
            "Side effects Rare.",
        ),
        (
            f'<section id="related-work"><h2>Related work</h2>{LINK_LIST_HTML * 9}</section>',
            "Related work" + " one two" * 9,
        ),
        ('<div class="informed-consent"><p>All agreed.</p></div>', "All agreed."),
        ('<h2><span id="Social_impact">Social impact</span></h2>', "Social impact"),
        ('<h2><span id="Advertising">Advertising</span></h2>', "Advertising"),
        ('<table><tr><td>Acme<td class="market-share">12%</table>', "Acme 12%"),
        (LINK_LIST_HTML, "one two"),
        (
            f"<section><h2>References</h2><div>{LINK_LIST_HTML * 9}</div></section>",
            "References" + " one two" * 9,
        ),
        ('<div class="related-reading"><a href=a>another story</a></div>', ""),
        ('<div class="share-everywhere">Tell a friend <button>now</button></div>', ""),
        (
            '<div class="social-media-bar">Follow us</div><div class="dfp-ad-unit">Buy</div>',
            "",
        ),
        (
            '<section id="reader-comments"><h2>Reader comments</h2><p>First!</p></section>',
            "",
        ),
        (
            '<ul class="post-tags"><li><a href=a>one</a></ul><div class="side-box">Weather</div>',
            "",
        ),
    ],
)
def test_class_or_id_alone_drops_only_unambiguous_boilerplate(inner, text):
    actual = extract_page_text(
        f"<article><h1>T</h1><p>Body.</p>{inner}<p>End.</p></article>"
    )
    assert actual == " ".join(f"T Body. {text} End.".split())


@pytest.mark.parametrize(
    "frame, before",
    [
        (
            "<article><header><h1>T</h1><p>The lead.</p><p>by nobody</p>May 5</header><p>{}</p></article>",
            "T The lead.",
        ),
        (
            '<article><header><div class="lead">Lead</div><p class="byline">By Al.</p></header>{}</article>',
            "Lead",
        ),
        (
            '<div class="title">T</div><div class="intro">Lead.</div><div class="body"><p>{}</p></div>',
            "T Lead.",
        ),
        (
            '<div class="site-title">no</div><div><h1>T</h1><div><div class="body"><p>{}</p></div></div></div>',
            "T",
        ),
        (
            "<main><article><h1>T</h1><p>{}</p></article><article><h2>Next</h2><p>A teaser.</p></article></main>",
            "T",
        ),
        (
            "<article><h2>Next</h2><p>A teaser.</p></article><article><h2>T</h2><p>{}</p></article>",
            "T",
        ),
    ],
)
def test_keeps_title_and_lead_but_drops_byline_and_teaser(frame, before):
    assert (
        extract_page_text(frame.format(make_text(1, 80)))
        == f"{before} {make_text(1, 80)}"
    )


@pytest.mark.parametrize(
    "frame, tag",
    [('<div class="post">{}</div>', "div"), ("<table><tr>{}</tr></table>", "td")],
)
def test_keeps_short_siblings_of_long_paragraph_in_unnamed_containers(frame, tag):
    paragraphs = ["First.", make_text(1, 200), make_text(2, 15)]
    menu = "<a href=a>no</a> <a href=b>no</a>"
    markup = frame.format(
        "".join(f"<{tag}>{content}</{tag}>" for content in [*paragraphs, menu])
    )
    assert extract_page_text(markup) == " ".join(paragraphs)


def test_paths_normalize_numbers_and_ignore_topic_classes():
    page = Page(
        '<div id="page"><div class="post-17 entry category-ads"><p>words</p></div></div>'
    )
    assert page.best_path() == "div#page > div.entry.post-0"
    assert page.text_at("div#page > div.other") is None


def test_parses_deeply_nested_and_malformed_markup():
    assert extract_page_text("<div>" * 50_000 + "deep" + "</span>" * 50_000) == "deep"
    assert extract_page_text("<p>start</p>" + "<a b='" * 50_000) == "start"
    assert extract_page_text(f"&#{'0' * 9_000}65;&#{'9' * 9_000};") == "A\ufffd"


def build_page_html(article: str, boilerplate: str) -> str:
    return f'<div class="a1"><p>{article}</p></div><div class="b2"><p>{boilerplate}</p></div>'


def test_host_level_vote_corrects_single_page_extraction_errors(crowded):
    notice = make_text(0, 80)
    long_article = make_text(1, 200_000)
    articles = (
        {n: make_text(n, 100) for n in range(10, 16)}
        | {n: make_text(n, 5) for n in range(20, 40)}
        | {40: ""}
    )
    rows = [
        (n, f"https://News.example/{n}", build_page_html(text, notice))
        for n, text in articles.items()
    ]
    rows += [
        (n, f"http://news.example/{n}", f"<main>{make_text(n, 9)}</main>")
        for n in (50, 51)
    ]
    rows += [
        (60, "http://news.example/", f"<section>{long_article}</section>"),
        (61, None, build_page_html("short", notice)),
    ]
    rows += [
        (62, "http://news.example/", None),
        (63, "http://other.example", ""),
        (None, "no host", "x"),
        rows[0],
    ]
    pages_df = add_conflicting_columns(create_local_table(crowded, rows, PAGE_SCHEMA))

    assert extract_page_text(build_page_html(articles[20], notice)) == notice
    winning_paths = vote_on_paths(pages_df).drop("path_id").collect()
    assert sorted(winning_paths) == [
        ("news.example", "div.a0", 6),
        ("news.example", "main", 2),
    ]
    extracted = collect_rows(
        extract_main_text(pages_df.withColumn("text", pages_df["url"]))
    )
    other_texts = {
        50: make_text(50, 9),
        51: make_text(51, 9),
        60: long_article,
        61: notice,
        62: "",
        63: "",
        None: "x",
    }
    assert (
        len(extracted) == len(rows)
        and {row["page_id"]: row["text"] for row in extracted} == articles | other_texts
    )
    assert_conflicting_columns_preserved(extracted)


def test_extracts_articles_from_site_with_twelve_layouts(spark, tmp_path):
    def make_page_row(layout_name: str, page_id: int, n_comment_words: int) -> tuple:
        header = f'<div class="title">Story {page_id}</div><div class="intro">{make_text(-page_id, 6)}.</div>'
        body = f'<p>{make_text(page_id, 70)}</p><div class="ad">Buy</div><section id="side-effects"><p>Rare.</p></section>'
        story = f'{header}<div class="text">{body}</div><div class="talk">{make_text(page_id + 1, n_comment_words)}</div>'
        markup = f'<nav>Home</nav><div class="{layout_name}">{story}</div><div class="sidebar">{make_text(0, 300)}</div>'
        expected[page_id] = (
            f"Story {page_id} {make_text(-page_id, 6)}. {make_text(page_id, 70)} Rare."
        )
        return page_id, f"https://site.example/{page_id}", markup

    expected, rows = {}, []
    for name, n_pages in zip("abcdefghijkl", [60, *[2] * 11]):
        for n_comment_words in [*[5] * n_pages, 400]:
            rows.append(make_page_row(name, len(rows) + 1, n_comment_words))
    assert extract_page_text(rows[-1][2]) != expected[len(rows)]
    create_local_table(spark, rows, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert (
        dict(page_articles(spark, str(tmp_path)).select("page_id", "text").collect())
        == expected
    )


def test_empty_input_returns_no_articles(spark):
    assert extract_main_text(create_local_table(spark, [], PAGE_SCHEMA)).collect() == []
