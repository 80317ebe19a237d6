"""Tests for HTML table and link extraction. All pages are synthetic."""

from hypothesis import given
from hypothesis import strategies as st

from statloom.defaults import SITE_URL
from statloom.plans.indicators import html_table_cells, page_links
from statloom.sources.html import parse_first_table, parse_links, parse_tables
from tests.brute_force import Page
from tests.support import assert_same_rows, write_input_tables, landed, parse_utc


def joined_strings(fragments: st.SearchStrategy, max_size: int) -> st.SearchStrategy:
    return st.lists(fragments, max_size=max_size).map("".join)


def wrapped_strings(
    prefixes: list[str], content: st.SearchStrategy, suffixes: list[str]
) -> st.SearchStrategy:
    return st.tuples(st.sampled_from(prefixes), content, st.sampled_from(suffixes)).map(
        "".join
    )


def expand_column_spans(texts: list, ends: list[int] | None) -> list:
    return (
        [
            text
            for text, start, end in zip(texts, [0, *ends], ends)
            for _ in range(start, end)
        ]
        if ends
        else texts
    )


INLINE = st.sampled_from(
    [
        *("a", "Я", " ", "\n\t", "1 < 2"),
        *(
            "&amp;",
            "&nbsp;",
            "&#1071;",
            "&#32;",
            "&lt;td&gt;",
            "&unknown;",
            "<br/>",
            "</b>",
        ),
        *(
            "<span title='a > b'>",
            "<!-- <td>x -->",
            "<style>td > a {}</style>",
            "<script>'<tr><a href=x>'</script>",
        ),
        *(
            "<a href=/a>",
            '<A HREF="b&amp;c" data-zoom-title="t">',
            "<a data-href='d'>",
            "<abbr href=e>",
            "<track>",
        ),
    ]
)
CELL = wrapped_strings(
    ["<td>", "<TH\n>", "<td rowspan=2>", "<td ROWSPAN='9' colspan=-1>"],
    joined_strings(INLINE, 4),
    ["", "</td> "],
)
ROW = wrapped_strings(
    ["<tr>", "<TR class=x>"], joined_strings(CELL, 3), ["", "</tr>\n"]
)
PAGE = joined_strings(
    INLINE
    | wrapped_strings(
        ["<table>", "<TABLE border=1><tbody>"], joined_strings(ROW, 4), ["</table>"]
    ),
    4,
)


@given(PAGE)
def test_parsing_matches_stdlib_html_parser(page):
    grids = [
        [
            {
                column: text
                for column, text in enumerate(expand_column_spans(*row), 1)
                if text is not None
            }
            for row in grid
        ]
        for grid in parse_tables(page)
    ]
    assert grids == Page(page).grids
    assert [link[:2] for link in parse_links(page)] == Page(page).links


def test_spans_repeat_cell_text_and_leave_gaps_null():
    page = "<table><tr><td>a<td>b<td rowspan=5 colspan=2>c<tr><td>d<tr><td colspan=2><td>e</table>"
    expected = [["a", "b", "c", "c"], ["d", None, "c", "c"], ["", "", "c", "c", "e"]]
    assert [
        [expand_column_spans(*row) for row in table] for table in parse_tables(page)
    ] == [expected]


def test_large_colspans_are_fully_expanded(spark, tmp_path):
    page = "<table><tr><td colspan=1500>a<td colspan=9000 rowspan=2>b<tr><td>c</table>"
    cells_df = html_table_cells(
        spark,
        write_input_tables(
            tmp_path, fetched_pages=[(1, 1, parse_utc("2024-01-01"), page)]
        ),
    )
    expected = [(1, column, "a") for column in range(1, 1501)] + [(2, 1, "c")]
    expected += [(row, column, "b") for row in (1, 2) for column in range(1501, 10_501)]
    assert_same_rows(cells_df.select("row_no", "col_no", "cell_text"), expected)


def test_parse_first_table_keeps_columns_aligned_with_huge_colspans():
    page = f"<table><tr><td colspan=2000000000>a<td>b<tr><td>c<td colspan=1999999999>d<td>e<tr><td colspan={'9' * 30}>f"
    assert [row[:4] for row in parse_first_table(page)] == [
        list("aaab"),
        list("cdde"),
        list("ffff"),
    ]


def test_query_string_unescaping_matches_browsers():
    assert parse_links('<a href="x?a&copy=1&amp;b&copy;">') == [
        ("x?a&copy=1&b©", None, False)
    ]


def test_unclosed_tags_are_parsed_in_linear_time():
    assert parse_links("<a href='x " * 200_000) == []


def test_table_cells_match_reference(spark, input_dir):
    expected = [
        (row["fetch_id"], table_no, row_no, column, text)
        for row in landed(input_dir, "fetched_pages")
        for table_no, grid in enumerate(Page(row["html"]).grids, 1)
        for row_no, cells in enumerate(grid, 1)
        for column, text in cells.items()
    ]
    assert_same_rows(html_table_cells(spark, input_dir), expected)


def test_page_links_match_reference(spark, input_dir):
    expected = []
    for row in landed(input_dir, "fetched_pages"):
        links = Page(row["html"]).links
        for link_no, (href, title) in enumerate(links, 1):
            is_last_for_title = title is not None and all(
                later_title != title for _, later_title in links[link_no:]
            )
            expected.append(
                (
                    row["fetch_id"],
                    link_no,
                    href,
                    title,
                    SITE_URL * href.startswith("/") + href,
                    is_last_for_title,
                )
            )
    assert_same_rows(page_links(spark, input_dir), expected)
