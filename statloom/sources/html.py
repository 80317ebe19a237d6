"""Extract tables and links from HTML pages with Arrow UDFs.

Resolving spans and character entities requires a sequential pass over each page, so parsing runs in Python.
Pages are tokenised with regular expressions, which is several times faster than a general HTML parser.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from statloom.sources.markup import (
    FLAGS,
    HIDDEN,
    MARKUP,
    TAG_BODY,
    UNCLOSED,
    decode_text,
    parse_attributes,
)

# Column numbers are 32-bit integers.
_MAX_COLUMN = 2**31 - 1
_SLOTS_PER_CHUNK = 4096

_UP_TO_ANCHOR = re.compile(
    rf"(?:[^<]*+<(?!a[\s/>])(?:{HIDDEN}|/?[a-z]{TAG_BODY}>|{UNCLOSED}|))*+[^<]*+(?:<a({TAG_BODY})>|.*)",
    FLAGS,
)
_SPAN = re.compile(r"\s*\+?0*([1-9][0-9]{0,10})[0-9]*\s*", FLAGS)
_WHITE_SPACE = re.compile(r"\s+", FLAGS)
_ROW_END_TAGS = {"/tr", "thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot"}

_GRID_TYPE = pa.list_(pa.list_(pa.string()))
_TABLES_TYPE = pa.list_(
    pa.list_(pa.struct({"texts": pa.list_(pa.string()), "ends": pa.list_(pa.int32())}))
)
_LINKS_TYPE = pa.list_(
    pa.struct({"href": pa.string(), "zoom_title": pa.string(), "chosen": pa.bool_()})
)

# A raw cell: its tag's attribute text, and the text nodes between its inner tags.
_Cell = tuple[str, list[str]]
# A run-length encoded row: each run's text (None for a gap) and last column (omitted if all runs are one slot wide).
_Row = tuple[list[str | None], list[int] | None]


def explode_table_slots(pages: DataFrame, page_key: str) -> DataFrame:
    """Explode the tables in `html` into one row per filled slot: `table_no`, `row_no`, `col_no` and `cell_text`.

    A cell's text is repeated in every grid slot it spans. Spans are expanded in Spark, so they can have any width.
    """
    tables = _make_page_udf(parse_tables, _TABLES_TYPE)(F.col("html"))
    first_col = F.coalesce(F.get("ends", F.col("run") - 1), "run").cast("bigint") + 1
    last_col = F.coalesce(F.get("ends", "run"), F.col("run") + 1).cast("bigint")
    row_key = [page_key, "table", "row"]
    return (
        pages.select(page_key, F.posexplode(tables).alias("table", "rows"))
        .select(page_key, "table", F.posexplode("rows").alias("row", "runs"))
        .select(
            *row_key, "runs.ends", F.posexplode("runs.texts").alias("run", "cell_text")
        )
        .where(F.col("cell_text").isNotNull() & (first_col <= last_col))
        .withColumn(
            "start",
            F.explode_outer(F.sequence(first_col, last_col, F.lit(_SLOTS_PER_CHUNK))),
        )
        .withColumn(
            "col",
            F.explode_outer(
                F.sequence(
                    "start", F.least(F.col("start") + _SLOTS_PER_CHUNK - 1, last_col)
                )
            ),
        )
        .selectExpr(
            page_key,
            "table + 1 AS table_no",
            "row + 1 AS row_no",
            "int(col) AS col_no",
            "cell_text",
        )
    )


def extract_first_table(html: Column) -> Column:
    """Return the rows of a page's first table (see `parse_first_table`), or null if the page has no table."""
    return _make_page_udf(parse_first_table, _GRID_TYPE)(html)


def links(html: Column) -> Column:
    """Return a page's links in order: `href`, `zoom_title`, and `chosen`, which flags the last link per title."""
    return _make_page_udf(parse_links, _LINKS_TYPE)(html)


def parse_tables(page: str) -> list[list[_Row]]:
    """Parse each table in a page into run-length encoded rows."""
    return [list(_lay_out_cells(rows)) for rows in _parse_table_cells(page)]


def parse_first_table(page: str) -> list[list[str | None]] | None:
    """Parse the first table into a grid of cell texts, with None for slots that no cell covers.

    After the third column, columns in which no cell starts are dropped because they duplicate the previous one.
    """
    tables = _parse_table_cells(page)
    if not tables:
        return None
    rows = list(_lay_out_cells(tables[0]))
    unspanned_width = max((len(texts) for texts, ends in rows if not ends), default=0)
    columns = sorted(
        {
            *range(max(unspanned_width, 3)),
            *chain.from_iterable(ends or () for _, ends in rows),
        }
    )
    return [
        (
            [
                texts[bisect_right(ends, column)]
                for column in columns[: bisect_left(columns, ends[-1])]
            ]
            if ends
            else texts
        )
        for texts, ends in rows
    ]


def parse_links(page: str) -> list[tuple[str, str | None, bool]]:
    """Parse a page's `a` elements that have an `href`."""
    anchors = map(parse_attributes, filter(None, _UP_TO_ANCHOR.findall(page)))
    page_links = [
        (anchor["href"], anchor.get("data-zoom-title"))
        for anchor in anchors
        if "href" in anchor
    ]
    last_index_by_title = {
        title: index for index, (_, title) in enumerate(page_links) if title is not None
    }
    return [
        (href, title, last_index_by_title.get(title) == index)
        for index, (href, title) in enumerate(page_links)
    ]


def _parse_table_cells(page: str) -> list[list[list[_Cell]]]:
    """Collect raw cells by table and row, tolerating missing row and cell end tags."""
    tables: list[list[list[_Cell]]] = []
    table = row = cell_texts = None
    tokens = MARKUP.split(page)
    for tag, attributes, text in zip(
        tokens[1::3], tokens[2::3], tokens[3::3], strict=True
    ):
        name = tag and tag.lower()
        if name in ("td", "th") and table is not None:
            if row is None:
                table.append(row := [])
            row.append((attributes, cell_texts := []))
        elif name in ("/td", "/th"):
            cell_texts = None
        elif name == "tr" and table is not None:
            table.append(row := [])
            cell_texts = None
        elif name in _ROW_END_TAGS:
            row = cell_texts = None
        elif name in ("table", "/table"):
            table = row = cell_texts = None
            if name == "table":
                tables.append(table := [])
        if cell_texts is not None:
            cell_texts.append(decode_text(text))
    return tables


def _make_page_udf(
    parse: Callable[[str], list | None], result_type: pa.DataType
) -> Callable[[Column], Column]:
    def parse_pages(pages: pa.Array) -> pa.Array:
        # Convert to Arrow page by page, so each page's Python objects are released before the next is read.
        parsed = [pa.array([parse(page.as_py() or "")], result_type) for page in pages]
        return pa.chunked_array(parsed, result_type).combine_chunks()

    return F.arrow_udf(parse_pages, from_arrow_type(result_type))


def _parse_spans(attribute_text: str) -> tuple[int, int]:
    attributes = parse_attributes(attribute_text)
    colspan, rowspan = (
        _SPAN.fullmatch(attributes.get(name, "")) for name in ("colspan", "rowspan")
    )
    return int(colspan[1]) if colspan else 1, int(rowspan[1]) if rowspan else 1


def _normalise_text(text_nodes: list[str]) -> str:
    text = "".join(text_nodes)
    return (
        _WHITE_SPACE.sub(" ", text).strip(" ")
        if " " in text or not text.isprintable()
        else text
    )


def _lay_out_cells(rows: list[list[_Cell]]) -> Iterator[_Row]:
    """Assign each cell to the first slot in its row that isn't covered by a rowspan from an earlier row."""
    # Each entry is (start column, exclusive end column, exclusive end row, text).
    active_rowspans: list[tuple[int, int, int, str]] = []
    for row_index, cells in enumerate(rows):
        if not active_rowspans and not any(
            attributes and "span" in attributes.lower() for attributes, _ in cells
        ):
            yield [_normalise_text(text_nodes) for _, text_nodes in cells], None
            continue
        placed_cells, column = [], 0
        for attributes, text_nodes in cells:
            while active_rowspans and active_rowspans[-1][0] <= column:
                placed_cells.append(active_rowspans.pop())
                column = max(column, placed_cells[-1][1])
            colspan, rowspan = _parse_spans(attributes)
            placed_cells.append(
                (
                    column,
                    column := min(column + colspan, _MAX_COLUMN),
                    row_index + rowspan,
                    _normalise_text(text_nodes),
                )
            )
        placed_cells += reversed(active_rowspans)
        active_rowspans = [
            cell for cell in reversed(placed_cells) if cell[2] > row_index + 1
        ]
        yield _run_length_encode(placed_cells)


def _run_length_encode(placed_cells: list[tuple[int, int, int, str]]) -> _Row:
    texts, ends = [], [0]
    for start, end, _, text in placed_cells:
        for run_text, run_end in ((None, start), (text, end)):
            if run_end > ends[-1]:
                texts.append(run_text)
                ends.append(run_end)
    return texts, ends[1:]
