"""Tests for main text extraction on synthetic sites with known article text."""

import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from statloom.llm.articles import extract_article_text
from statloom.llm.dom import parse_page
from statloom.llm.extraction import extract_main_text, induce_wrappers
from statloom.llm.frames import BROADCAST_BYTES_SETTING
from statloom.llm.queries import page_articles
from statloom.llm.templates import align, dumps, loads, merge, build_template
from tests.llm.support import (
    assert_columns_preserved,
    pages,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, landed, override_spark_conf

LEGAL_BOILERPLATE = generate_text(9999, 400)
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>{paragraphs}"
        "<div class='shareBar'>{teaser}</div><form><p>{teaser}</form></article><section id=comments><article><p>"
        "{remark}</article></section></main><aside>{teaser}</aside><footer>{teaser}</footer>"
    ),
    "meaningless_names": (
        f"<div class=x1>{{links}}</div><div class=x2><p>{LEGAL_BOILERPLATE}</div><div class=x3><div class=x4><h1>{{title}}</h1>"
        "{paragraphs}<div class=x5>Tell a friend</div><p>Thanks for reading.</div><div class=x6>{teaser}</div></div>"
        "<div class=x7><div class=x8>{remark}</div></div>"
    ),
    "no_names": (
        f"<div><h1>Site</h1>{{links}}</div><div><h1>{{title}}</h1><div>{{lines}}</div></div><div><p>{LEGAL_BOILERPLATE}</div>"
    ),
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}<td><p>{teaser}<p>{remark}</table>",
    "long_comments": "<div class=a><h1>{title}</h1>{paragraphs}</div><div class=b>"
    + "<div><p>{remark}</div>" * 7,
    "lead_and_pieces": (
        "<div><h1>{title}</h1><div class=c>{lead}</div><div>{rest}</div><div class=ad>{teaser}</div><div>{last}</div>"
        "</div><div><article>{teaser}</article></div>"
    ),
    "wrapped": (
        "<form><div class='page sidebar-left'><div id=post-{number} class=has-comments><h1>{title}</h1>{paragraphs}"
        "</div><div class=sidebar>{teaser}</div></div></form>"
    ),
}


def generate_site_pages(layout: str, num_pages: int) -> list[tuple[str, str]]:
    """Return an (HTML, expected article text) pair for each generated page."""
    site_pages = []
    for page_idx in range(num_pages):
        title, *lines = (
            generate_text(100 * page_idx + i, 30 if i else 5)
            for i in range(4 + page_idx % 5)
        )
        html = LAYOUTS[layout].format(
            number=page_idx,
            title=title,
            paragraphs="".join(f"<p>{line}" for line in lines),
            lines="".join(f"<div>{line}</div>" for line in lines),
            lead=lines[0],
            rest="".join(f"<p>{line}" for line in lines[1:-1]),
            last=lines[-1],
            links="".join(
                f"<li><a href='/{word}'>{word}</a>"
                for word in generate_text(-page_idx, 40).split()
            ),
            teaser=generate_text(5000 + page_idx, 12),
            remark=generate_text(6000 + page_idx, 25),
        )
        site_pages.append((html, "\n".join([title, *lines])))
    return site_pages


def extract_with_template(html_pages: list[str]) -> list[str]:
    template = loads(
        dumps(
            reduce(merge, (build_template(parse_page(html)[0]) for html in html_pages))
        )
    )
    return [extract_article_text(html, template) for html in html_pages]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for row in landed(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(page_articles(spark, sample_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_induces_one_wrapper_per_host(spark, cluster_like, broadcast_bytes):
    crawl = [
        (f"http://{layout}.example/", *page)
        for layout in LAYOUTS
        for page in generate_site_pages(layout, 12)
    ]
    pages_df = pages(
        spark, [(page_id, url, html) for page_id, (url, html, _) in enumerate(crawl)]
    ).repartition(7)
    with override_spark_conf(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert_same_rows(
            extract_main_text(pages_df),
            [(page_id, url, text) for page_id, (url, _, text) in enumerate(crawl)],
        )
    assert [
        loads(row.template).pages for row in induce_wrappers(pages_df).collect()
    ] == [12] * len(LAYOUTS)


def test_template_is_required_to_separate_long_boilerplate_from_short_article():
    html_pages, articles = zip(*generate_site_pages("no_names", 2))
    pages_without_headings = [re.sub("<h1>.*?</h1>", "", html) for html in html_pages]
    assert LEGAL_BOILERPLATE in extract_article_text(pages_without_headings[0], None)
    assert extract_with_template(pages_without_headings) == [
        article.partition("\n")[2] for article in articles
    ]


def test_removes_boilerplate_regardless_of_page_length(spark):
    boilerplate = "".join(f"<p>{generate_text(9000 + i, 30)}" for i in range(60))
    layouts = {
        "long-notice": (
            3,
            "<p>{}",
            f"<div class=a>{{}}</div><div class=b>{boilerplate}</div>",
        ),
        "many-paragraphs": (
            200,
            "<p>{}",
            "<article>{}<p>Thanks for reading.</article>",
        ),
        "many-children": (
            2100,
            "<div>{}</div>",
            "<article>{}<div class=b>Tell a friend</div></article>",
        ),
        "alike-children": (
            150,
            "<div>{}</div>",
            "<article>{}<div>Tell a friend</div></article>",
        ),
    }
    crawl = []
    for host, (min_lines, line_html, html) in layouts.items():
        for page_idx in range(10):
            lines = [
                generate_text(10_000 * (page_idx + 1) + i, 6)
                for i in range(min_lines + page_idx)
            ]
            body = "".join(map(line_html.format, lines))
            crawl.append(
                (
                    len(crawl),
                    f"http://{host}.example/",
                    html.format(body),
                    "\n".join(lines),
                )
            )
    actual = extract_main_text(
        pages(spark, [row[:3] for row in crawl]).repartition(7)
    ).collect()
    assert len(actual) == len(crawl)
    assert {row.url for row in actual if row.text != crawl[row.page_id][3]} == set()


def test_supports_multiple_layouts_per_host():
    html_pages, articles = zip(
        *(page for layout in LAYOUTS for page in generate_site_pages(layout, 10))
    )
    assert extract_with_template(html_pages) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "table", "wrapped"])
def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(layout):
    html, article = generate_site_pages(layout, 5)[-1]
    assert extract_with_template([html] * 20) == [article] * 20
    last_line = article.rpartition("\n")[2]
    versions = [
        [text.replace(last_line, generate_text(seed, 30)) for seed in range(20)]
        for text in (html, article)
    ]
    assert extract_with_template(versions[0]) == versions[1]


def test_tree_alignment_finds_maximum_ordered_matching():
    left, _ = parse_page(
        "<div></div><div><h1></h1><section></section></div><nav></nav>"
    )
    right, _ = parse_page("<nav></nav><div><section></section></div>")
    assert align(left, right) == (3, [(1, 1, [(1, 0, [])])])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain <b>te</b>xt", "plain text"),
        (
            "<title>no</title><p> a \n\t b<br>c&amp;amp;&#233;&#x1F600;<p><p>&lt;d&gt;",
            "a b\nc&amp;é😀\n<d>",
        ),
        ("<p>a<script>'</p>'</script><!-- <p>no --><style>p{}</style>b", "ab"),
        (
            "<p>a <span class=ad>no</span><span hidden>no</span><i style='display: none'>no</i>b",
            "a b",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table></b></div>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        ("<nav>only a menu</nav>", ""),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_handles_block_elements_html_entities_and_hidden_content(html, text):
    assert extract_article_text(html, None) == text


TAGS = [
    "p",
    "div",
    "article",
    "h1",
    "li",
    "td",
    "tr",
    "a",
    "nav",
    "svg",
    "div class=ad",
    "main",
]


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
                    "x",
                    "<",
                    "y ",
                ]
            )
        )
    )
)
def test_template_induction_handles_malformed_html(page_fragments):
    assert (
        len(extract_with_template(["", *map("".join, page_fragments)]))
        == len(page_fragments) + 1
    )


def test_handles_edge_case_rows_and_empty_input(spark, cluster_like):
    lines = [generate_text(seed, 8) for seed in range(20_000)]
    cases = [
        (1, "http://a.example/", None, ""),
        (None, "http://a.example/", "", ""),
        *[(2, None, "<p>no host", "no host")] * 2,
        (
            3,
            "http://a.example/",
            "".join(f"<div>{line}</div>" for line in lines),
            "\n".join(lines),
        ),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [row[:3] for row in cases]), "text"
    )
    actual = extract_main_text(pages_df).collect()
    assert_same_rows(
        [(row.page_id, row.text) for row in actual], [(row[0], row[3]) for row in cases]
    )
    assert_columns_preserved(actual)
    assert extract_main_text(pages(spark, [])).collect() == []
