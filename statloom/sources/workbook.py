"""Read worksheets from xlsx workbooks.

Spark can't open zip archives, so a Python helper unpacks each workbook into rows of raw cell text.
Type casting and all reshaping are done with DataFrames.
"""

import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import date
from io import BytesIO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Date serials count days from EXCEL_EPOCH, or from 1904 if the workbook uses the 1904 date system.
EXCEL_EPOCH = date(1899, 12, 30)
EPOCH_1904_OFFSET_DAYS = 1462
MAX_DATE_SERIAL = (date.max - EXCEL_EPOCH).days
# IDs of the built-in number formats that display a calendar date.
DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_FORMAT = re.compile(r"[dy]|^[^hs]*m[^hs]*$", re.IGNORECASE)
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ROW_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "kinds": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 5_000


def read_worksheets(workbooks: DataFrame, only_sheet: str | None = None) -> DataFrame:
    """Explode the workbooks in `xlsx_bytes` into one row per non-empty sheet row, passing other columns through.

    `kinds` and `texts` hold each cell's type and raw text, starting at column A, with null for blank cells.
    `only_sheet` is the column holding the name of the sheet to read; by default all sheets are read. An
    unusable workbook produces a single row with `problem` set to 'unreadable' or 'no_sheet'.
    """
    passthrough_fields = [
        field
        for field in workbooks.schema
        if field.name not in ("xlsx_bytes", only_sheet)
    ]
    passthrough_columns = [field.name for field in passthrough_fields]

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, workbook_indices = [], []
            for index, content in enumerate(batch["xlsx_bytes"]):
                requested_sheets = (
                    {batch[only_sheet][index].as_py()} if only_sheet else None
                )
                rows += unpack_workbook(content.as_py() or b"", requested_sheets)
                workbook_indices += [index] * (len(rows) - len(workbook_indices))
                if rows and (len(rows) >= _ROWS_PER_BATCH or index == len(batch) - 1):
                    unpacked = pa.array(rows, pa.struct(_ROW_SCHEMA)).flatten()
                    columns = (
                        batch.select(passthrough_columns).take(workbook_indices).columns
                        + unpacked
                    )
                    yield pa.record_batch(
                        columns, names=passthrough_columns + _ROW_SCHEMA.names
                    )
                    rows, workbook_indices = [], []

    return workbooks.mapInArrow(
        unpack_batches,
        StructType(passthrough_fields + from_arrow_schema(_ROW_SCHEMA).fields),
    )


def cell_number(kind: Column, text: Column) -> Column:
    """Return a numeric cell's value as a double, or null for other cell types."""
    return F.when(kind == "number", text.try_cast("double"))


def cell_date(kind: Column, text: Column) -> Column:
    """Return a date cell's value as a date, or null for other cell types."""
    return F.when(kind == "date", F.date_add(F.lit(EXCEL_EPOCH), text.try_cast("int")))


def unpack_workbook(
    content: bytes, requested_sheets: set[str] | None = None
) -> list[tuple]:
    """Return all rows of the requested sheets, or a single error row. Partial results are never returned."""
    try:
        workbook = _Workbook(content)
        sheet_names = [
            name
            for name in workbook.sheets
            if requested_sheets is None or name in requested_sheets
        ]
        if requested_sheets and not sheet_names:
            return [(None, None, None, None, "no_sheet")]
        return [
            (name, *row, None) for name in sheet_names for row in workbook.rows(name)
        ]
    except _CORRUPT_WORKBOOK_ERRORS:
        return [(None, None, None, None, "unreadable")]


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = ZipFile(BytesIO(content))
        relationships = {
            rel.get("Id"): (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.join("/xl", rel.attrib["Target"]),
            )
            for rel in self._part("/xl/_rels/workbook.xml.rels")
        }
        workbook = self._part("/xl/workbook.xml")
        self._namespace = workbook.tag.removesuffix("workbook")
        self.sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            rel_ids = [value for name, value in sheet.items() if name.endswith("}id")]
            self.sheets[sheet.get("name")] = relationships[rel_ids[0]][1]
        uses_1904_epoch = any(
            entry.get("date1904") in ("1", "true")
            for entry in workbook.iterfind("{*}workbookPr")
        )
        self._day_offset = EPOCH_1904_OFFSET_DAYS if uses_1904_epoch else 0
        part_paths = dict(relationships.values())
        shared_strings = (
            self._part(part_paths["sharedStrings"])
            if "sharedStrings" in part_paths
            else []
        )
        self._strings = [self._joined_runs(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._part(part_paths["styles"]))
            if "styles" in part_paths
            else set()
        )

    def rows(self, sheet_name: str) -> Iterator[tuple[int, list, list]]:
        """Stream a sheet's non-empty rows. A row or cell without an address follows the previous one."""
        row_tag, row_no = f"{self._namespace}row", 0
        for _, row in ElementTree.iterparse(self._open(self.sheets[sheet_name])):
            if row.tag != row_tag:
                continue
            row_no = _parse_row_number(row.get("r") or row_no + 1)
            values, column = {}, 0
            for cell in row:
                address = cell.get("r")
                column = (
                    _parse_column_number(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if value := self._value(cell):
                    values[column] = value
            if values:
                yield row_no, *zip(
                    *(
                        values.get(column, (None, None))
                        for column in range(1, max(values) + 1)
                    )
                )
            row.clear()

    def _value(self, cell: ElementTree.Element) -> tuple[str, str] | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(f"{self._namespace}is")
            return None if inline is None else ("text", self._joined_runs(inline))
        text = cell.findtext(f"{self._namespace}v")
        if cell_type == "str" and text is not None:
            return "text", text
        if not text:
            return None
        if cell_type == "n":
            if (
                cell.get("s", "0") in self._date_styles
                and 0 <= float(text) + self._day_offset < MAX_DATE_SERIAL + 1
            ):
                return "date", str(int(float(text)) + self._day_offset)
            return "number", text
        if cell_type == "s":
            return "text", self._strings[int(text)]
        if cell_type == "b":
            return "boolean", "true" if text in ("1", "true") else "false"
        if cell_type == "d":
            return "date", str((date.fromisoformat(text[:10]) - EXCEL_EPOCH).days)
        return "error", text

    def _joined_runs(self, item: ElementTree.Element) -> str:
        runs = [item, *item.findall(f"{self._namespace}r")]
        return "".join(run.findtext(f"{self._namespace}t", "") for run in runs)

    def _open(self, path: str):
        return self._archive.open(posixpath.normpath(path).lstrip("/"))

    def _part(self, path: str) -> ElementTree.Element:
        return ElementTree.parse(self._open(path)).getroot()


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            _DATE_FORMAT.search(symbols)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_row_number(address: str | int) -> int:
    if not 0 < int(address) < 2**31:
        raise ValueError(f"not a row: {address}")
    return int(address)


def _parse_column_number(letters: str) -> int:
    if not (len(letters) <= 3 and letters.isascii() and letters.isalpha()):
        raise ValueError(f"not a column: {letters}")
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
