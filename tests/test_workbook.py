"""Tests for parsing XLSX workbooks."""

from datetime import date
from random import Random

import pyarrow.parquet as pq

from statloom.plans.indicators import workbook_cells
from statloom.sources.workbook import unpack_workbook
from tests import brute_force
from tests.documents import RawCell, build_workbook
from tests.support import assert_same_rows, write_input_tables, landed, parse_utc


def make_typed_cell(cell_type: str, value) -> tuple:
    value_index = {"number": 1, "date": 2}.get(cell_type, 0)
    return cell_type, *(value if index == value_index else None for index in range(3))


def test_workbook_cells_match_reference_implementation(spark, input_dir):
    expected = [
        (row["workbook_id"], sheet_name, *address, *make_typed_cell(*cell))
        for row in landed(input_dir, "workbook_files")
        for sheet_name, cells in brute_force.workbook_cells(row["xlsx_bytes"]).items()
        for address, cell in cells.items()
    ]
    assert_same_rows(workbook_cells(spark, input_dir), expected)


def test_parses_cell_types_and_reports_unreadable_workbooks(spark, tmp_path):
    cell_cases = {
        ' t="inlineStr"><is><r><t>a</t></r><r><t> b </t></r><rPh><t>sound</t></rPh></is></c>': (
            "text",
            "a b ",
        ),
        ' t="str"><f>A1</f><v>result</v></c>': ("text", "result"),
        ' t="e"><f>1/0</f><v>#DIV/0!</v></c>': ("error", "#DIV/0!"),
        ' t="b"><v>0</v></c>': ("boolean", "false"),
        ' t="d"><v>2024-02-29T10:00:00</v></c>': ("date", date(2024, 2, 29)),
        ' s="2"><v>45292.99</v></c>': ("date", date(2024, 1, 1)),
        ' s="3"><f>3/2000</f><v>1.5E-3</v></c>': ("number", 0.0015),
        ' s="4"><v>0.5</v></c>': ("number", 0.5),
        ' s="1"><v>1e12</v></c>': ("number", 1e12),
        ' s="1"/>': None,
        "><f>A1</f></c>": None,
    }
    missing_refs_xml = '<row r="7"><c r="AB7"><v>1</v></c><c><v>2</v></c></row><row><c s="1"><v>0</v></c></row>'
    contents = [
        build_workbook({"kinds": {5: [RawCell(cell_xml) for cell_xml in cell_cases]}}),
        build_workbook({"a & b": missing_refs_xml, "blank": {}}, from_1904=True),
        build_workbook({"whole": {1: [1]}, "broken": "<row>"}),
        b"<html>not found</html>",
        None,
    ]
    files = [
        (workbook_id, "", parse_utc("2024-01-01"), content)
        for workbook_id, content in enumerate(contents)
    ]
    actual_df = workbook_cells(
        spark,
        write_input_tables(tmp_path / "input", workbook_files=files),
        str(tmp_path / "output"),
    )
    assert_same_rows(
        actual_df,
        [
            *(
                (0, "kinds", 5, column, *make_typed_cell(*cell))
                for column, cell in enumerate(cell_cases.values(), 1)
                if cell
            ),
            (1, "a & b", 7, 28, *make_typed_cell("number", 1.0)),
            (1, "a & b", 7, 29, *make_typed_cell("number", 2.0)),
            (1, "a & b", 8, 1, *make_typed_cell("date", date(1904, 1, 1))),
        ],
    )
    assert_same_rows(
        pq.read_table(tmp_path / "output" / "report"),
        [(workbook_id, "unreadable") for workbook_id in (2, 3, 4)],
    )


def test_corrupt_workbook_does_not_raise():
    # Overwrite a byte and truncate the workbook at each offset to simulate corruption.
    workbook_bytes = build_workbook({"sheet": {1: ["a", 1, date(2020, 1, 1)]}})
    rng = Random(1)
    for offset in range(len(workbook_bytes)):
        assert unpack_workbook(
            workbook_bytes[:offset]
            + bytes([rng.randrange(256)])
            + workbook_bytes[offset + 1 :]
        )
        assert unpack_workbook(workbook_bytes[:offset])[0][-1] == "unreadable"
