"""Naive reference implementations of the document jobs, using standard library parsers instead of Spark."""

import calendar
import json
import re
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta
from html.parser import HTMLParser
from io import BytesIO
from itertools import product
from xml.dom import minidom
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from statloom.defaults import RUN_DATE, SITE_URL
from statloom.functions.dates import MONTH_NAMES
from tests.support import landed

WHITESPACE = " \t\n\r\f\v"


def number(text: str | None) -> float | None:
    normalized = re.sub("[ \u00a0\u202f]", "", text or "").replace(",", ".")
    return (
        float(normalized)
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", normalized)
        else None
    )


def day(text: str | None) -> date | None:
    if not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.(19|20)[0-9]{2}", text or ""):
        return None
    try:
        return datetime.strptime(text, "%d.%m.%Y").date()
    except ValueError:
        return None


def month(year: str | None, month_name: str | None) -> tuple[date | None, date | None]:
    if not re.fullmatch("(19|20)[0-9]{2}", year or "") or month_name not in MONTH_NAMES:
        return None, None
    month_start = date(int(year), MONTH_NAMES.index(month_name) + 1, 1)
    return month_start, month_start.replace(
        day=calendar.monthrange(month_start.year, month_start.month)[1]
    )


def get_latest_by_key(rows: Iterable[dict], key: str, id_column: str) -> dict:
    return {
        row[key]: row
        for row in sorted(rows, key=lambda row: (row["fetched_at"], row[id_column]))
    }


class Page(HTMLParser):
    """Parses an HTML page into `links` as (href, title) and table `grids` as lists of {column: text}."""

    def __init__(self, html: str | None):
        super().__init__()
        self.links = []
        self._tables = []
        self._cell = None
        self.feed(html or "")
        self.grids = [self._grid(rows) for rows in self._tables]

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        self.handle_endtag(tag)
        if tag == "a" and "href" in attributes:
            self.links.append((attributes["href"], attributes.get("data-zoom-title")))
        elif tag == "table":
            self._tables.append([])
        elif tag == "tr":
            self._tables[-1].append([])
        elif tag in ("td", "th"):
            self._cell = {**attributes, "text": ""}
            self._tables[-1][-1].append(self._cell)

    def handle_endtag(self, tag):
        if tag in ("table", "tr", "td", "th"):
            self._cell = None

    def handle_data(self, data):
        if self._cell is not None and not self.cdata_elem:
            self._cell["text"] += data

    @staticmethod
    def _grid(rows: list[list[dict]]) -> list[dict[int, str]]:
        grid = [{} for _ in rows]
        for index, cells in enumerate(rows):
            for cell in cells:
                spans = (cell.get(name, "") for name in ("colspan", "rowspan"))
                colspan, rowspan = (
                    max(int(span), 1) if span.isdecimal() else 1 for span in spans
                )
                start_col = min(set(range(1, len(grid[index]) + 2)) - set(grid[index]))
                for grid_row, column in product(
                    grid[index : index + rowspan], range(start_col, start_col + colspan)
                ):
                    grid_row[column] = re.sub(
                        f"[{WHITESPACE}]+", " ", cell["text"]
                    ).strip(" ")
        return grid


def workbook_cells(content: bytes | None) -> dict[str, dict[tuple[int, int], tuple]]:
    """Return {(row, column): (kind, value)} for each sheet. Supports only the formats used in the test workbooks."""
    try:
        archive = ZipFile(BytesIO(content or b""))
    except BadZipFile:
        return {}

    def read_elements(path: str, tag: str) -> list:
        return (
            minidom.parse(archive.open(path)).getElementsByTagName(tag)
            if path in archive.namelist()
            else []
        )

    def get_text(parent, tag: str) -> str:
        return "".join(
            node.data
            for child in parent.getElementsByTagName(tag)
            for node in child.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    custom_formats = read_elements("xl/styles.xml", "numFmt")
    date_formats = ["14"]
    date_formats += [
        fmt.getAttribute("numFmtId")
        for fmt in custom_formats
        if "yy" in fmt.getAttribute("formatCode")
    ]
    styles = [
        style.getAttribute("numFmtId")
        for style in read_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in read_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            address = int(row), sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(letters[::-1])
            )
            cell_type = cell.getAttribute("t")
            raw_value = get_text(cell, "v")
            if cell_type in ("inlineStr", "s"):
                cells[address] = "text", (
                    shared_strings[int(raw_value)] if raw_value else get_text(cell, "t")
                )
            elif cell_type == "b":
                cells[address] = "boolean", str(raw_value == "1").lower()
            elif cell_type == "e":
                cells[address] = "error", raw_value
            elif raw_value and styles[int(cell.getAttribute("s") or 0)] in date_formats:
                cells[address] = "date", date(1899, 12, 30) + timedelta(
                    float(raw_value) // 1
                )
            elif raw_value:
                cells[address] = "number", float(raw_value)
    return sheets


def iter_staged_sources(input_dir: str) -> Iterator[dict]:
    """Yield each catalog source with its staging `status` and its `table` or `workbook`."""
    pages = get_latest_by_key(
        landed(input_dir, "fetched_pages"), "source_id", "fetch_id"
    )
    workbooks = get_latest_by_key(
        landed(input_dir, "workbook_files"), "file_url", "workbook_id"
    )
    for source in landed(input_dir, "source_catalog"):
        fetch = pages.get(source["source_id"], {})
        page, is_matrix = Page(fetch.get("html")), source["layout"] == "matrix"
        urls = [
            SITE_URL + href
            for href, title in page.links
            if is_matrix and title == source["indicator_name"]
        ]
        file_url = urls[-1] if urls else None
        download = workbooks.get(file_url, {})
        table = (
            page.grids[0]
            if page.grids and source["layout"] in ("rate", "quote")
            else None
        )
        failure_checks = {
            "bad_layout": source["layout"] not in ("rate", "quote", "matrix"),
            "no_page": fetch.get("html") is None,
            "no_table": not is_matrix and table is None,
            "no_link": is_matrix and not urls,
            "no_file": is_matrix and download.get("xlsx_bytes") is None,
        }
        status = next(
            (reason for reason, failed in failure_checks.items() if failed), "staged"
        )
        staged_fields = {
            "fetch_id": fetch.get("fetch_id"),
            "file_url": file_url,
            "workbook": download,
            "table": table,
        }
        yield {**source, **staged_fields, "status": status}


def build_indicator_panel(
    input_dir: str, layouts=("rate", "quote", "matrix")
) -> list[tuple]:
    transforms = {"rate": _rate_rows, "quote": _quote_rows, "matrix": _matrix_rows}
    return [
        (source["source_id"], source["indicator_name"], *row)
        for source in iter_staged_sources(input_dir)
        if source["status"] == "staged" and source["layout"] in layouts
        for row in transforms[source["layout"]](source)
    ]


def _intervals(points: Iterable[tuple]) -> list[tuple]:
    """Convert (date, payload) pairs to (payload, date_from, date_to) intervals, skipping null dates."""
    sorted_points = sorted(
        (point for point in points if point[0]), key=lambda point: point[0]
    )
    end_dates = [start for start, _ in sorted_points[1:]] + [RUN_DATE]
    return [
        (payload, start, end) for (start, payload), end in zip(sorted_points, end_dates)
    ]


def _national_rows(rows: list[dict], date_col: int, value_col: int) -> list[tuple]:
    return [
        (None, *row)
        for row in _intervals(
            (day(row.get(date_col)), number(row.get(value_col))) for row in rows
        )
    ]


def _quote_rows(source: dict) -> list[tuple]:
    return _national_rows(source["table"], 1, 3)


def _rate_rows(source: dict) -> list[tuple]:
    header, *body = source["table"] or [{}]
    columns = {title: column for column, title in sorted(header.items(), reverse=True)}
    return (
        _national_rows(body, columns["Дата"], columns["Ставка"])
        if {"Дата", "Ставка"} <= set(columns)
        else []
    )


def _matrix_rows(source: dict) -> list[tuple]:
    cells = workbook_cells(source["workbook"]["xlsx_bytes"]).get(
        source["sheet_name"], {}
    )

    def read_cell(address: tuple, expected_kind: str, parse):
        kind, value = cells.get(address, (None, None))
        return (
            value if kind == expected_kind else parse(value) if kind == "text" else None
        )

    headers = [
        address for address in sorted(cells) if address[0] == 2 and address[1] > 1
    ]
    column_intervals = _intervals(
        (read_cell(address, "date", day), address[1]) for address in headers
    )
    return [
        (label, read_cell((row, column), "number", number), start, end)
        for (row, label_col), (kind, label) in cells.items()
        if row >= 3
        and label_col == 1
        and kind == "text"
        and not label.endswith(("ФЕДЕРАЦИЯ", "ОКРУГ"))
        for column, start, end in column_intervals
    ]


class Reply:
    """Parses an SDMX message into `status`, `code_lists` as (concept, codes) and `series` as (key, attributes, obs)."""

    def __init__(self, text: str | None):
        self.code_lists, self.series = [], []
        try:
            root = ElementTree.fromstring(text or "")
        except ElementTree.ParseError:
            self.status = "malformed" if text else "missing"
            return
        self.status = (
            "ok" if root.tag.rpartition("}")[2] == "GenericData" else "wrong_root"
        )
        if self.status == "ok":
            self.code_lists = [
                self._code_list(element)
                for element in root.iterfind("{*}CodeLists/{*}CodeList")
            ]
            self.series = [
                self._series(element)
                for element in root.iterfind("{*}DataSet/{*}Series")
            ]

    @staticmethod
    def _code_list(element: ElementTree.Element) -> tuple:
        codes = [
            (
                code.get("value"),
                code.get("parentCode"),
                [(child.text or "").strip(WHITESPACE) for child in code],
            )
            for code in element
        ]
        return element.get("id"), codes

    @staticmethod
    def _series(element: ElementTree.Element) -> tuple:
        key = [
            (entry.get("concept"), entry.get("value"))
            for entry in element.iterfind("{*}SeriesKey/*")
        ]
        attributes = [
            entry.get("value") for entry in element.iterfind("{*}Attributes/*")
        ]
        obs = []
        for entry in element.iterfind("{*}Obs"):
            year = entry.findtext("{*}Time")
            value = entry.find("{*}ObsValue")
            obs.append(
                (
                    year and year.strip(WHITESPACE),
                    None if value is None else number(value.get("value")),
                )
            )
        return key + [(None, None)] * 3, attributes + [None] * 2, obs

    def labels(self, key: list[tuple]) -> list | None:
        """Return the region and type labels, or None if either code is unknown."""
        label_lookup = {}
        for concept, codes in self.code_lists:
            for code, _, descriptions in codes:
                label_lookup.setdefault(
                    (concept, code), descriptions[0] if descriptions else None
                )
        is_decodable = all(
            None not in entry and entry in label_lookup for entry in key[:2]
        )
        return [label_lookup[entry] for entry in key[:2]] if is_decodable else None

    def panel_rows(self) -> list[tuple]:
        return [
            (*self.labels(key), value, *month(year, attributes[1]))
            for key, attributes, obs in self.series
            if self.labels(key)
            for year, value in obs
        ]


def read_replies(input_dir: str) -> list[dict]:
    return [
        {**row, "reply": Reply(row["xml_text"])}
        for row in landed(input_dir, "sdmx_messages")
    ]


def get_latest_replies(input_dir: str) -> dict[int, dict]:
    return get_latest_by_key(
        (row for row in read_replies(input_dir) if row["reply"].status == "ok"),
        "selection_id",
        "message_id",
    )


def build_sdmx_panel(input_dir: str) -> list[tuple]:
    latest = get_latest_replies(input_dir)
    return [
        (selection_id, *row)
        for selection_id, message in latest.items()
        for row in message["reply"].panel_rows()
    ]


def iter_readable_selections(input_dir: str) -> Iterator[tuple[dict, dict]]:
    """Yield (row, parsed document) for each selection that contains a valid JSON object."""
    for row in landed(input_dir, "selections"):
        try:
            document = json.loads(row["json_text"] or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            yield row, document
