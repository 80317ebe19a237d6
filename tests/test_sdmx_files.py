"""Tests for scanning SDMX documents that are split across tasks."""

import gzip
from datetime import date

import pyarrow.parquet as pq
import pytest

from statloom.plans.sdmx import scan_dataset_files, sdmx_file_panel_job
from statloom.sources import sdmx_files
from statloom.sources.xml_passages import FRAGMENT_BYTES
from tests.brute_force import Reply
from tests.documents import code_list_element, build_sdmx_message, series_element
from tests.support import (
    assert_same_rows,
    landed,
    record_tasks,
    save,
    override_spark_conf,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}


def series(number: int, prefix: str = "") -> str:
    key = [("s_AREA", f"0{number}"), ("s_KIND", ' <"&>\n')]
    return series_element(
        key,
        [("EI", "%"), ("PERIOD", "май")],
        [("2020", f"{number},5"), ("2021", "-")],
        prefix,
    )


def make_panel_row(dataset_id: int, number: int) -> tuple:
    return dataset_id, f"0{number}", ' <"&>\n', "", date(2020, 5, 1), number + 0.5


def write(directory, dataset_id: int, xml_text: str) -> None:
    (directory / f"dataset_id={dataset_id}").mkdir()
    (directory / f"dataset_id={dataset_id}" / "reply.xml").write_text(
        xml_text, encoding="utf-8"
    )


def test_each_series_is_read_once_across_input_splits(spark, tmp_path):
    code_lists = code_list_element("s_AREA", [("1", None, ["Time Series"])])
    write(
        tmp_path,
        1,
        build_sdmx_message(
            code_lists,
            "\r\n".join(series(number, "ns3:") for number in range(200)),
            "ns3:",
        ),
    )
    non_plain_series = (
        series(1)
        .replace("<Series>", "<Series a='1' >")
        .replace("</Series>", "</Series\n>")
    )
    write(
        tmp_path,
        2,
        build_sdmx_message(
            "",
            f"<Series/>{non_plain_series}{non_plain_series}<!-- note -->{series(2)}<Series></Series>",
        ),
    )
    write(tmp_path, 3, build_sdmx_message())
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        scanned_df = scan_dataset_files(spark, str(tmp_path))
        with record_tasks(spark) as tasks:
            assert_same_rows(
                scanned_df,
                [
                    *(make_panel_row(1, number) for number in range(200)),
                    make_panel_row(2, 1),
                    make_panel_row(2, 1),
                    make_panel_row(2, 2),
                ],
            )
    assert sum(task.scanned_rows > 0 for task in tasks) > 20


@pytest.mark.parametrize("heading", ["", "Time Series>"])
def test_large_file_is_scanned_once_without_shuffling_xml(spark, tmp_path, heading):
    numbers = range(4 * FRAGMENT_BYTES // len(series(1)))
    write(
        tmp_path,
        1,
        xml_text := build_sdmx_message(
            f"<Name>{heading}</Name>", "".join(map(series, numbers))
        ),
    )
    with record_tasks(spark) as tasks:
        assert_same_rows(
            scan_dataset_files(spark, str(tmp_path)),
            [make_panel_row(1, number) for number in numbers],
        )
    assert sum(task.scanned_rows for task in tasks) < 1.01 * xml_text.count("<")
    assert sum(task.shuffled_bytes for task in tasks) < 10_000


def test_scanned_row_count_scales_with_series_not_tags(spark, tmp_path):
    write(tmp_path, 1, build_sdmx_message("", "".join(map(series, range(1000)))))
    with record_tasks(spark) as tasks:
        assert_same_rows(
            scan_dataset_files(spark, str(tmp_path)),
            [make_panel_row(1, number) for number in range(1000)],
        )
    assert sum(task.scanned_rows for task in tasks) < 3 * 1000


def test_scan_handles_large_non_series_sections_and_compressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sdmx_files, "MAX_PIECE_BYTES", 1000)
    input_dir = tmp_path / "my files"
    (input_dir / "dataset_id=3").mkdir(parents=True)
    body = "".join(map(series, range(20)))
    write(
        input_dir,
        1,
        build_sdmx_message(
            code_list_element(
                "s_AREA", [(str(code), None, ["a"]) for code in range(200)]
            ),
            body,
        ),
    )
    write(input_dir, 2, build_sdmx_message("", body))
    (input_dir / "dataset_id=3" / "reply.xml.gz").write_bytes(
        gzip.compress(build_sdmx_message("", body).encode())
    )
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        scanned_df = scan_dataset_files(spark, str(input_dir))
    assert_same_rows(
        scanned_df,
        [
            make_panel_row(dataset_id, number)
            for dataset_id in (1, 2, 3)
            for number in range(20)
        ],
    )


def test_series_inside_comments_and_groups_are_skipped_in_large_files(spark, tmp_path):
    numbers = range(3 * FRAGMENT_BYTES // len(series(1)))
    series_xml = "\n".join(map(series, numbers))
    write(
        tmp_path,
        1,
        build_sdmx_message(
            "",
            f"{series_xml}<!--{series(1)}-->{series_xml}<Group>{series(2)}</Group>{series_xml}<Series/>",
        ),
    )
    assert_same_rows(
        scan_dataset_files(spark, str(tmp_path)),
        [make_panel_row(1, number) for number in numbers] * 3,
    )


def test_commented_out_series_are_skipped_even_across_splits(
    spark, cluster_like, tmp_path
):
    commented_series = "".join(series(number) for number in range(100, 140))
    body = f"{series(1)}<!-- {commented_series} -->{series(2)}<!--{series(9)}--><!--{commented_series}-->{series(3)}"
    write(tmp_path, 1, build_sdmx_message("", body))
    write(tmp_path, 2, build_sdmx_message("", series(4)))
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        assert_same_rows(
            scan_dataset_files(spark, str(tmp_path)),
            [
                make_panel_row(1, 1),
                make_panel_row(1, 2),
                make_panel_row(1, 3),
                make_panel_row(2, 4),
            ],
        )


def test_scan_raises_on_malformed_series(spark, tmp_path):
    write(tmp_path, 1, build_sdmx_message("", series(1).replace("</Obs>", "", 1)))
    with pytest.raises(ValueError, match="reply.xml can't be read: malformed"):
        scan_dataset_files(spark, str(tmp_path)).collect()


def assert_load_matches_strict_parser(
    spark, tmp_path, xml_by_id: dict[int, str], split_bytes: int
) -> None:
    input_dir = save(
        tmp_path / "my files",
        {f"{file_id}.xml": xml_text for file_id, xml_text in xml_by_id.items()},
    )
    replies = {file_id: Reply(xml_text) for file_id, xml_text in xml_by_id.items()}
    with override_spark_conf(
        spark,
        SMALL_SPLITS_CONF | {"spark.sql.files.maxPartitionBytes": str(split_bytes)},
    ):
        panel_df = sdmx_file_panel_job(spark, input_dir, str(tmp_path))
    assert_same_rows(
        panel_df,
        [
            (file_id, *panel_row)
            for file_id, reply in replies.items()
            for panel_row in reply.panel_rows()
        ],
    )
    report = pq.read_table(tmp_path / "report").to_pylist()
    statuses = {
        int(row["file_path"].rpartition("/")[2].removesuffix(".xml")): row["status"]
        for row in report
    }
    assert statuses == {file_id: reply.status for file_id, reply in replies.items()}


def test_file_panel_matches_reply_panel(spark, odd_dir, tmp_path):
    xml_by_id = {
        row["message_id"]: row["xml_text"] or ""
        for row in landed(odd_dir, "sdmx_messages")
    }
    assert_load_matches_strict_parser(spark, tmp_path, xml_by_id, 5000)


def test_markup_in_cdata_and_comments_is_not_parsed_regardless_of_split_boundaries(
    spark, tmp_path
):
    valid_series = series_element(
        [("s_AREA", "1"), ("s_KIND", "2")],
        [("EI", "%"), ("PERIOD", "май")],
        [("2020", "1")],
    )

    def build_document(label: str, body: str) -> str:
        region_codes = f"<Code value='1'><Description>{label}</Description></Code><Code value='1'/>"
        type_code_list = code_list_element("s_KIND", [("2", None, [])])
        return build_sdmx_message(
            f"<CodeList id='s_AREA'>{region_codes}</CodeList>{type_code_list}", body
        )

    # Some of these documents are intentionally malformed.
    malformed_series = valid_series.replace("</Obs>", "")
    documents = [
        build_document("<![CDATA[<!-- </Series></Code>]]>", valid_series * 4),
        build_document(
            f"<![CDATA[{valid_series * 4}<!--{malformed_series}]]>", valid_series
        ),
        "\ufeff"
        + build_document(
            "a",
            f"{valid_series}<!--<![CDATA[{valid_series * 3}{malformed_series}{valid_series * 5}-->{valid_series}<?skip {valid_series * 4}?>",
        ),
        build_document(
            "a",
            f"<!--{valid_series * 4}{valid_series.replace('2020', '--')}{valid_series * 4}-->",
        ),
        build_document("a", valid_series * 3 + malformed_series + valid_series),
        build_document("a", f"<Group>{valid_series}</Group>{valid_series}"),
        build_document("a", valid_series * 2)[:-2],
        f"<Error>{valid_series}</Error>",
    ]
    assert_load_matches_strict_parser(spark, tmp_path, dict(enumerate(documents)), 700)
