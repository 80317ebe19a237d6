"""Tests for the indicator load pipeline and its stages."""

from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from statloom.defaults import RUN_DATE, SITE_URL
from statloom.plans import indicators
from statloom.plans.indicators.staged import STAGED_TABLES, IncrementalPanel
from statloom.plans.indicators.staging import StagingArea
from statloom.sources.tables import read_table
from tests import brute_force
from tests.documents import build_workbook
from tests.support import (
    assert_same_rows,
    write_input_tables,
    record_tasks,
    save,
    to_tuples,
    parse_utc,
)

MARCH = parse_utc("2024-03-01")
NOVEMBER = parse_utc("2024-11-01")
RATE_PAGE_HTML = """<table><tr><th>№<th>Пометка<th>Ставка<th>Дата
    <tr><td>1<td>"a", b<td>11,50<td>15.06.2015<tr><td>2<td><td>1&nbsp;005,5<td>17.09.2013
    <tr><td>3<td><td>9<td>x</table>"""


def make_catalog_row(
    source_id: int, layout: str, sheet_name: str | None = None
) -> tuple:
    return source_id, f"indicator {source_id}", layout, "", sheet_name, "shared name"


def test_full_load_writes_each_source_once_in_sorted_order(spark, input_dir, tmp_path):
    expected = brute_force.build_indicator_panel(input_dir)
    assert_same_rows(
        indicators.indicator_panel_job(spark, input_dir, str(tmp_path)), expected
    )

    files = sorted((tmp_path / "panel").glob("*.parquet"))
    sort_keys = [
        row
        for file in files
        for row in to_tuples(pq.read_table(file, columns=["date_from", "indicator"]))
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)
    report = pq.read_table(tmp_path / "report").to_pylist()
    assert +Counter({row["source_id"]: row["panel_rows"] for row in report}) == Counter(
        row[0] for row in expected
    )


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (indicators.rate_page_job, "rate"),
        (indicators.quote_page_job, "quote"),
        (indicators.matrix_workbook_job, "matrix"),
    ],
)
def test_single_layout_load_matches_reference(spark, input_dir, job, layout):
    expected = brute_force.build_indicator_panel(input_dir, [layout])
    assert expected
    assert_same_rows(job(spark, input_dir), expected)


def test_staging_preserves_full_tables_and_workbook_bytes(spark, input_dir, tmp_path):
    sources = list(brute_force.iter_staged_sources(input_dir))
    expected = [
        (
            *(source[name] for name in ("source_id", "status", "fetch_id", "file_url")),
            source["workbook"].get("workbook_id"),
            None if source["table"] is None else len(source["table"]),
        )
        for source in sources
    ]
    assert_same_rows(
        indicators.source_staging_job(spark, input_dir, str(tmp_path)), expected
    )

    staging = StagingArea(spark, str(tmp_path))
    staged_rows = to_tuples(staging.tables("rate")) + to_tuples(staging.tables("quote"))
    assert {
        (*row[:2], col_no): text
        for row in staged_rows
        for col_no, text in enumerate(row[2], 1)
        if text
    } == {
        (source["source_id"], row_no, col_no): text
        for source in sources
        for row_no, cells in enumerate(source["table"] or [], 1)
        for col_no, text in cells.items()
        if text
    }
    assert dict(to_tuples(staging.workbooks().select("source_id", "xlsx_bytes"))) == {
        source["source_id"]: source["workbook"]["xlsx_bytes"]
        for source in sources
        if source["status"] == "staged" and source["layout"] == "matrix"
    }


def test_rerun_overwrites_previous_output(spark, tmp_path):
    catalog = [make_catalog_row(1, "rate"), make_catalog_row(2, "rate")]
    first_input_dir = write_input_tables(
        tmp_path / "first",
        source_catalog=catalog,
        fetched_pages=[(1, 1, MARCH, RATE_PAGE_HTML)],
    )
    pages = [
        (1, 1, MARCH, RATE_PAGE_HTML),
        (2, 1, NOVEMBER, "<p>closed"),
        (3, 2, MARCH, RATE_PAGE_HTML),
    ]
    second_input_dir = write_input_tables(
        tmp_path / "second", source_catalog=catalog, fetched_pages=pages
    )
    output_dir = str(tmp_path / "output")

    indicators.indicator_panel_job(spark, first_input_dir, output_dir)
    assert_same_rows(
        indicators.indicator_panel_job(
            spark, second_input_dir, output_dir, run_date=date(2016, 1, 1)
        ),
        [
            (2, "indicator 2", None, 1005.5, date(2013, 9, 17), date(2015, 6, 15)),
            (2, "indicator 2", None, 11.5, date(2015, 6, 15), date(2016, 1, 1)),
        ],
    )
    assert {
        row[0]
        for row in to_tuples(StagingArea(spark, f"{output_dir}/staging").tables("rate"))
    } == {2}


def test_load_report_includes_failure_reason_per_source(spark, tmp_path):
    layouts = ["rate", "rate", "rate", "quote", "quote", "chart", *["matrix"] * 5]
    workbook = build_workbook(
        {
            "итого": {
                2: [None, date(2020, 1, 1)],
                3: ["Край", 1],
                4: ["ДАЛЬНИЙ ОКРУГ", 1],
            }
        }
    )
    links = {8: "/none", 9: "/cut", 10: "/other", 11: "/good"}
    pages = {
        1: RATE_PAGE_HTML,
        2: "<table><tr><th>Дата<th>Цена<tr><td>01.01.2020<td>1</table>",
        3: "<p>closed",
        5: "<table><tr><td>banner</table>",
        7: "<a href='/good'>",
        **{
            source_id: f"<a href='{href}' data-zoom-title='indicator {source_id}'>"
            for source_id, href in links.items()
        },
    }
    downloads = {
        "/cut": workbook[:-40],
        "/other": build_workbook({"прочее": {1: [1]}}),
        "/good": workbook,
    }
    input_dir = write_input_tables(
        tmp_path,
        source_catalog=[
            make_catalog_row(source_id, layout, "итого")
            for source_id, layout in enumerate(layouts, 1)
        ],
        fetched_pages=[
            (source_id, source_id, MARCH, page) for source_id, page in pages.items()
        ],
        workbook_files=[
            (workbook_id, SITE_URL + href, MARCH, data)
            for workbook_id, (href, data) in enumerate(downloads.items())
        ],
    )
    assert_same_rows(
        indicators.indicator_load_report(spark, input_dir).drop("layout"),
        [
            (1, "loaded", 2, 1),
            (2, "missing_column", 0, 1),
            (3, "no_table", 0, 0),
            (4, "no_page", 0, 0),
            (5, "no_rows", 0, 1),
            (6, "bad_layout", 0, 0),
            (7, "no_link", 0, 0),
            (8, "no_file", 0, 0),
            (9, "unreadable", 0, 0),
            (10, "no_sheet", 0, 0),
            (11, "loaded", 1, 1),
        ],
    )


def test_oversized_character_reference_does_not_fail_load(spark, tmp_path):
    # Intentionally malformed test input.
    malformed_html = f"<a href='&#{'7' * 5000};'><table><tr><td>&#{'7' * 5000};</table>"
    pages = [
        (1, 1, MARCH, malformed_html),
        (2, 2, MARCH, malformed_html),
        (3, 3, MARCH, RATE_PAGE_HTML),
    ]
    catalog = [
        make_catalog_row(1, "rate"),
        make_catalog_row(2, "matrix"),
        make_catalog_row(3, "rate"),
    ]
    panel_df = indicators.indicator_panel_job(
        spark, write_input_tables(tmp_path, source_catalog=catalog, fetched_pages=pages)
    )
    assert [row.source_id for row in panel_df.collect()] == [3, 3]


def test_single_layout_load_does_not_shuffle_unused_pages(spark, tmp_path):
    large_page = Random(0).randbytes(500_000).hex()
    pages = [
        (1, 1, MARCH, large_page),
        (2, 1, NOVEMBER, RATE_PAGE_HTML),
        (3, 2, MARCH, large_page),
    ]
    input_dir = write_input_tables(
        tmp_path,
        source_catalog=[make_catalog_row(1, "rate"), make_catalog_row(2, "quote")],
        fetched_pages=pages,
    )
    with record_tasks(spark) as tasks:
        assert indicators.rate_page_job(spark, input_dir).count() == 2
    assert sum(task.shuffled_bytes for task in tasks) < 50_000


def test_quote_csv_counts_banner_rows_as_skipped(spark, tmp_path):
    files = [
        (
            1,
            1,
            MARCH,
            'Валюта\nс 01.01.2020\nДата,Единиц,Курс\n01.01.2020,10,"25,5"\n31.02.2020,1,1',
        )
    ]
    input_dir = write_input_tables(
        tmp_path / "input",
        source_catalog=[make_catalog_row(1, "quote")],
        staged_csv=files,
    )
    series_df = indicators.quote_csv_series(spark, input_dir, str(tmp_path / "output"))
    assert_same_rows(series_df, [(1, 1, 25.5, 2.55, date(2020, 1, 1), RUN_DATE)])
    assert pq.read_table(tmp_path / "output" / "files")[
        "skipped_records"
    ].to_pylist() == [4]


def test_csv_files_in_same_folder_merge_into_one_series(spark, tmp_path):
    catalog = [
        make_catalog_row(1, "rate"),
        make_catalog_row(2, "quote"),
        make_catalog_row(3, "rate"),
        make_catalog_row(4, "matrix"),
    ]
    files = {
        "1/10.csv": "Ставка,Дата\n3,02.01.2020\n4,01.01.2020\n5,never",
        "1/9.csv": "\ufeffДата,Ставка\r\n02.01.2020,1\r\n02.01.2020,2\r\n",
        "1/11.csv": "",
        "2/latest copy.csv": "banner\n05.01.2020,10,x",
        "4/1.csv": "01.01.2020,1,1",
    }
    job_dirs = (
        write_input_tables(tmp_path / "input", source_catalog=catalog),
        save(tmp_path / "csv", files),
        str(tmp_path / "output"),
    )
    jan_1, jan_2, jan_5 = (date(2020, 1, day) for day in (1, 2, 5))
    for _ in range(2):
        assert_same_rows(
            indicators.csv_folder_panel_job(spark, *job_dirs).drop(
                "indicator", "region"
            ),
            [
                (1, 10, 4.0, jan_1, jan_2),
                (1, 9, 1.0, jan_2, jan_2),
                (1, 9, 2.0, jan_2, jan_2),
                (1, 10, 3.0, jan_2, RUN_DATE),
                (2, None, None, jan_5, RUN_DATE),
            ],
        )
    report = pq.read_table(
        tmp_path / "output" / "files", columns=["file_id", "status", "skipped_records"]
    )
    assert_same_rows(
        report, [(9, "read", 0), (10, "read", 1), (11, "empty", 0), (None, "read", 1)]
    )
    assert pq.read_table(tmp_path / "output" / "missing_folders")[
        "source_id"
    ].to_pylist() == [3]


def test_csv_jobs_report_invalid_files_and_skipped_records(spark, tmp_path):
    csv_contents = [
        None,
        "Дата,Цена\n01.01.2020,1",
        'Ставка,Дата\n"1,5",01.01.2020\nСтавка,Дата\n2,x',
    ]
    files = [(file_id, 1, MARCH, text) for file_id, text in enumerate(csv_contents)]
    input_dir = write_input_tables(
        tmp_path / "input",
        source_catalog=[make_catalog_row(1, "rate")],
        staged_csv=files,
    )
    series_df = indicators.rate_csv_series(spark, input_dir, str(tmp_path / "output"))
    assert_same_rows(series_df, [(2, 1, 1.5, date(2020, 1, 1), RUN_DATE)])
    report = pq.read_table(
        tmp_path / "output" / "files", columns=["file_id", "status", "skipped_records"]
    )
    assert_same_rows(
        report, [(0, "empty", 0), (1, "missing_column", 1), (2, "read", 2)]
    )


def test_refresh_replaces_only_updated_sources_and_is_idempotent(spark, tmp_path):
    files = [
        (source_id, source_id, MARCH, f"Дата,Ставка\n01.01.2020,{source_id}")
        for source_id in (1, 2, 3)
    ]
    files += [(4, 1, NOVEMBER, "Дата,Ставка\n01.01.2021,9"), (5, 2, NOVEMBER, "")]
    input_dir = write_input_tables(
        tmp_path / "input",
        source_catalog=[make_catalog_row(source_id, "rate") for source_id in (1, 2, 3)],
        staged_csv=files,
    )
    catalog_df, staged_df, sheets_df = (
        read_table(spark, input_dir, name) for name in STAGED_TABLES
    )
    panel = IncrementalPanel(spark, str(tmp_path / "panel"))
    panel.refresh(catalog_df, staged_df.where("file_id <= 3"), sheets_df, 1, RUN_DATE)
    initial_files = set(panel.read().inputFiles())

    for _ in range(2):
        panel.refresh(catalog_df, staged_df, sheets_df, 2, RUN_DATE, since=NOVEMBER)
        assert_same_rows(
            panel.read().select("source_id", "value", "load_no"),
            [(1, 9.0, 2), (3, 3.0, 1)],
        )
    new_files = set(panel.read().inputFiles()) - initial_files
    assert {row.source_id for row in spark.read.parquet(*new_files).collect()} == {1, 2}
    assert all(Path(file.removeprefix("file://")).exists() for file in initial_files)
