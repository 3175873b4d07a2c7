"""Tests for main text extraction from HTML pages. All sites, articles and comments are synthetic."""

import re
from functools import reduce
from html import unescape

import pytest

from fundloom.llm import dom, queries
from fundloom.llm.html_extraction import extract_text, induce_wrappers
from tests.llm.corpus import (
    generate_text,
    query_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import as_tuples, assert_same_rows, data_dir

NOTICE = generate_text(120, "notice")
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>
        {body}<aside>{stray}</aside><footer>{stray}</footer><section id="comments">{comments}</section></article>
        <form><label>{stray}</label></form></main><div class="cookieBar">{notice}</div>""",
    "named": """<div class="page has-sidebar"><div class="top-menu">{links}</div>
        <div id="post-{number}"><h1>{title}</h1>
        <div class="ad">{stray}</div><div class="text">{body}</div><div class="reader-comments">{comments}</div></div>
        <div class="sidebar">{stray}</div></div>""",
    "nameless": """<div><div>{links}</div><div><p>{notice}</p></div></div><div><div><h1>{title}</h1>{body}
        <p>Please tell a friend about us.</p></div><div>{comments}</div><div>{stray}</div></div>""",
    "headless": """<table><tr><td>{links}<td>{body}<td>{stray}</table><div>{notice}</div>""",
    "wrapped": """<form><div class="x1">{links}</div><div class="x2"><h1>{title}</h1>{body}</div></form><p>{notice}""",
    "described": """<div class="page has-sidebar"><div class="post category-social tag-cookies">
        <div class="text-with-ads">{body}</div></div><div class="sidebar casino-night">{stray}</div></div>""",
    "subheaded": """<form id="pageForm"><nav>{links}</nav><div><h2>{title}</h2><div>{body}</div></div></form>""",
    "blog": """<header><h2>The Site</h2></header><article><header class="entry-header"><h2>{title}</h2></header>
        {body}</article><aside><article><header><h2>{stray}</h2></header>{comments}</article></aside>""",
    "cluttered": """<article><h1>{title}</h1>{body}<a class="share-button" href="/">Share {number}</a>
        <ul><li class="topic">{links}</ul><time hidden>{number}</time><site-notice hidden>{stray}</site-notice>
        <div class="casino-ads">{stray}</div><div id="disqus_thread">{comments}</div></article>""",
}


def make_pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def make_page(layout, page_id):
    """Return the HTML of a generated page and its expected main text."""
    title = generate_text(6, f"title {page_id}")
    paragraphs = [generate_text(25, f"{page_id} {i}") for i in range(2 + page_id % 4)]
    html = LAYOUTS[layout].format(
        number=page_id,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(
            f'<a href="/{word}">{word}</a> '
            for word in generate_text(4 + page_id % 3, page_id).split()
        ),
        comments="".join(
            f"<div><b>Reader</b><p>{generate_text(30, f'{page_id} {n}!')}</p></div>"
            for n in range(page_id % 5)
        ),
        stray=generate_text(8, f"stray {page_id}"),
        notice=NOTICE,
    )
    text = " ".join([title] * ("{title}" in LAYOUTS[layout]) + paragraphs)
    return (
        f"<html><head><title>{title}</title><script>var p = '<p>';</script></head><body>{html}",
        text,
    )


def assert_extracts(spark, cases):
    """Assert that extraction returns the expected text for each (url, html, text) case."""
    extracted_df = extract_text(
        make_pages(
            spark,
            [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        )
    )
    assert dict(as_tuples(extracted_df.select("page_id", "text"))) == {
        page_id: case[2] for page_id, case in enumerate(cases)
    }


def test_tree_matching_preserves_order_and_prefers_larger_match():
    left = dom.parse_html(
        "<nav>a</nav><div>b</div><div><ul>c</ul><table>d</table></div>"
    )
    right = dom.parse_html("<div><ul>x</ul><table>y</table></div><nav>z</nav>")
    size, pairs = dom.match_children(left, right)
    assert (size, [pair[:2] for pair in pairs]) == (5, [(2, 0)])


def test_removes_template_boilerplate_per_host(spark):
    assert_extracts(
        spark,
        [
            (f"http://{layout}/{n}", *make_page(layout, n))
            for layout in LAYOUTS
            for n in range(24)
        ],
    )


def test_handles_hosts_with_few_distinct_pages(spark):
    ids_by_layout = {
        "semantic": [4],
        "named": [3, 3, 3],
        "wrapped": [1, 2],
        "headless": [1, 2],
    }
    assert_extracts(
        spark,
        [
            (f"http://{layout}/", *make_page(layout, n))
            for layout, ids in ids_by_layout.items()
            for n in ids
        ],
    )


def test_duplicate_pages_do_not_skew_sampling(spark):
    rows = [
        (page_id, "http://host/", make_page("nameless", page_id)[0])
        for page_id in range(6)
    ]
    assert_same_rows(
        induce_wrappers(make_pages(spark, rows * 40)),
        induce_wrappers(make_pages(spark, rows)),
    )


@pytest.mark.parametrize(
    "inline",
    [
        "<span hidden>no <span>nor</span> this</span>",
        '<a href="/buy" class="sponsored">no</a>',
        '<b style="display: none">no</b>',
        "<svg><svg></svg><text>no</text></svg>",
        '<img class="ad"><input hidden><i aria-hidden="true"/>',
    ],
)
def test_removes_inline_hidden_text_and_ads(inline):
    (text_run,) = dom.parse_html(
        f'<p>before {inline} <span class="comment">after</span>'
    ).children
    assert text_run.blocks == ["before after"]


def test_preserves_outlier_page_and_frequent_paragraph(spark):
    typical = [make_page("named", page_id) for page_id in range(12)]
    with_intro = [
        (html.replace('"text">', '"text"><p>Dear reader.'), text)
        for html, text in typical[:5]
    ]
    with_intro = [
        (html, re.sub(r"^((\S+ ){6})", r"\1Dear reader. ", text))
        for html, text in with_intro
    ]
    assert_extracts(
        spark,
        [
            ("http://host/", *page)
            for page in (*with_intro, *typical[5:], make_page("semantic", 20))
        ],
    )


def test_finds_article_after_many_siblings(spark):
    def make_case(url, page_id):
        boxes = "".join(
            f'<div class="box"><a href="/{n}">link {n}</a></div>'
            for n in range(100 + page_id)
        )
        teaser = generate_text(8, f"teaser {page_id}")
        text = generate_text(200, page_id)
        return (
            url,
            f'<div class="teaser">{teaser}</div>{boxes}<div class="story"><p>{text}</div>',
            text,
        )

    assert_extracts(
        spark,
        [
            make_case(None, 9),
            *(make_case("http://host/", page_id) for page_id in range(5)),
        ],
    )


@pytest.mark.parametrize(
    "closing", ['<div class="end">{}</div>', '<p class="line">{}</p>']
)
def test_removes_boilerplate_after_many_siblings(spark, closing):
    def make_case(page_id):
        lines = [generate_text(10, f"{page_id} {i}") for i in range(100 + page_id)]
        body = "".join(f'<p class="line">{line}</p>' for line in lines)
        return (
            "http://host/",
            f"<article>{body}{closing.format(NOTICE)}</article>",
            " ".join(lines),
        )

    assert_extracts(spark, [make_case(page_id) for page_id in range(5)])


def test_fully_aligns_wide_trees_that_differ_at_both_ends():
    rows = "<div>row</div>" * 3000
    size, pairs = dom.match_children(
        dom.parse_html(f"<nav>a</nav>{rows}"),
        dom.parse_html(f"{rows}<footer>z</footer>"),
    )
    assert (size, [pair[:2] for pair in pairs]) == (
        6000,
        [(i + 1, i) for i in range(3000)],
    )


def test_boilerplate_threshold_uses_frequency_across_all_host_pages(spark):
    def make_case(host, page_id, n_pages):
        content_blocks = [
            generate_text(30, f"{host} {page_id}"),
            *["Markets were calm."] * (100 * page_id < 79 * n_pages),
        ]
        body = "".join(
            f"<p>{block}</p>"
            for block in content_blocks
            + ["Tell a friend."] * (100 * page_id >= 20 * n_pages)
        )
        return (
            f"http://host{host}/",
            f"<article>{body}</article>",
            " ".join(content_blocks),
        )

    page_counts = [100] * 5 + [600]
    assert_extracts(
        spark,
        [
            make_case(host, page_id, n_pages)
            for host, n_pages in enumerate(page_counts)
            for page_id in range(n_pages)
        ],
    )


def test_duplicate_pages_with_different_ads_count_once(spark):
    html, text = make_page("nameless", 0)
    duplicates = [
        (f'{html}<div class="ad">{generate_text(5, seed)}</div>', text)
        for seed in range(300)
    ]
    assert_extracts(
        spark,
        [
            ("http://host/", *page)
            for page in (*duplicates, *(make_page("nameless", n) for n in (1, 2, 3)))
        ],
    )


def test_outlier_page_does_not_determine_host_article_node(spark):
    cases = [
        *(make_page("headless", page_id) for page_id in range(300)),
        make_page("semantic", 301),
    ]
    assert_extracts(
        spark,
        [
            (f"http://host{n_pages}/", *page)
            for n_pages in (12, 301)
            for page in cases[-n_pages:]
        ],
    )


def test_preserves_titles_when_one_page_has_text_above_its_title(spark):
    (html, text), *other_pages = [
        make_page("subheaded", page_id) for page_id in range(40)
    ]
    outlier = html.replace("<h2>", "<p>Updated.</p><h2>"), f"Updated. {text}"
    assert_extracts(
        spark, [("http://host/", *page) for page in (outlier, *other_pages)]
    )


def test_page_specific_element_ids_do_not_grow_wrapper_or_mask_boilerplate(spark):
    def make_case(page_id):
        id_suffix = "".join(chr(ord("a") + int(digit)) for digit in f"{page_id:04}")
        text = generate_text(30, page_id)
        return (
            "http://host/",
            f'<article><p id="x{id_suffix}">{text}</p><div id="y{id_suffix}">{NOTICE}</div></article>',
            text,
        )

    cases = [make_case(page_id) for page_id in range(300)]
    assert_extracts(spark, cases)
    assert (
        len(
            induce_wrappers(
                make_pages(spark, [(None, url, html) for url, html, _ in cases])
            )
            .first()
            .wrapper
        )
        < 300
    )


def test_merged_shapes_fully_match_every_page():
    shapes = [
        dom.get_child_shapes(dom.parse_html(make_page(layout, page_id)[0]))
        for layout in LAYOUTS
        for page_id in range(5)
    ]
    merged = reduce(dom.merge_shapes, shapes)
    assert all(
        dom.match_shapes(merged, shape)[0] == dom.match_shapes(shape, shape)[0]
        for shape in shapes
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(20, seed) for seed in range(3000)]
    expected_by_html = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain &amp;amp; &#233;&#x1F331;&nbsp;\n text < 3": "plain &amp; é🌱 text < 3",
        "<p>in<b>line</b><br>break<p hidden>no</p><p>open<!-- <p>no --><![odd]></div><style>p{}": "inline break open",
        "<div>" * 5000 + "deep": "deep",
        "".join(
            f"<div class=c{n % 2}><p>{text}</div>" for n, text in enumerate(paragraphs)
        ): " ".join(paragraphs),
    }
    assert_extracts(
        spark,
        [
            (url, *case)
            for n, case in enumerate(expected_by_html.items())
            for url in (None, *[f"x://{n}"] * 2)
        ],
    )
    assert extract_text(make_pages(spark, [])).isEmpty()


def test_applies_saved_wrappers_to_new_pages_and_preserves_other_columns(spark):
    wrappers = induce_wrappers(
        make_pages(
            spark, [(n, "http://HOST/", make_page("nameless", n)[0]) for n in range(5)]
        )
    )
    html, text = make_page("nameless", 9)
    new_pages = with_conflicting_columns(
        make_pages(spark, [(None, "http://host/9", html)])
    )
    expected = [(*row, text) for row in as_tuples(new_pages.drop("html"))]
    assert_same_rows(
        extract_text(with_conflicting_columns(new_pages, "text"), wrappers), expected
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_extracts_articles_from_sample_pages(spark, scale):
    def get_article_text(html):
        article_html = html.partition("<article>")[2].partition("</article>")[0]
        return " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())

    rows = query_sample_rows(scale, "SELECT page_id, url, html FROM pages")
    expected = [
        (page_id, url, get_article_text(html), len(get_article_text(html)))
        for page_id, url, html in rows
    ]
    assert_same_rows(queries.page_texts(spark, data_dir(scale)), expected)
