"""Tests for jobs that read SDMX replies. The messages are synthetic, and some are intentionally malformed."""

from collections import Counter
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from statloom.plans import sdmx, selections
from statloom.sources.tables import read_table
from tests import brute_force
from tests.documents import code_list_element, build_sdmx_message, series_element
from tests.support import (
    assert_same_rows,
    write_input_tables,
    landed,
    to_tuples,
    parse_utc,
)

REGIONS = code_list_element(
    "s_AREA",
    [("0100", None, ["Первый"]), ("100", None, ["Второй"]), ("0100", None, ["x"])],
)
TYPES = (
    '<CodeList id="s_KIND"><Code value="1">'
    "<Description> a<![CDATA[ & ]]><!-- c -->&#98; </Description></Code></CodeList>"
)


def series(region: str, period: str, *obs: tuple) -> str:
    return series_element(
        [("s_AREA", region), ("s_KIND", "1")], [("EI", "%"), ("PERIOD", period)], obs
    )


def get_key_codes(key: list[tuple]) -> list[str | None]:
    return [code for _, code in key[:3]]


def blank_to_null(*values: str | None) -> list[str | None]:
    return [value or None for value in values]


def test_panel_matches_brute_force(spark, input_dir, tmp_path):
    assert_same_rows(
        sdmx.sdmx_panel_job(spark, input_dir, str(tmp_path)),
        brute_force.build_sdmx_panel(input_dir),
    )
    report = pq.read_table(tmp_path / "report", columns=["message_id", "status"])
    assert_same_rows(
        report,
        [
            (row["message_id"], row["reply"].status)
            for row in brute_force.read_replies(input_dir)
        ],
    )


def test_known_reply_produces_expected_panel(spark, tmp_path):
    unrelated_code_list = code_list_element("sXAREA", [("7", None, ["Чужой"])])
    series_xml = (
        series("0100", "февраль", ("2020", "101,5"), (" 2021\n", "…"))
        + series("100", "неизвестно", ("2020", "1"))
        + series("7", "март", ("2020", "2"))
    )
    xml_text = build_sdmx_message(unrelated_code_list + REGIONS + TYPES, series_xml)
    messages = [
        (1, 5, 1, parse_utc("2024-01-01"), xml_text),
        (2, 5, 1, parse_utc("2024-02-01"), xml_text[:-1]),
    ]
    assert_same_rows(
        sdmx.sdmx_panel_job(
            spark, write_input_tables(tmp_path, sdmx_messages=messages)
        ),
        [
            (5, "Первый", "a & b", 101.5, date(2020, 2, 1), date(2020, 2, 29)),
            (5, "Первый", "a & b", None, date(2021, 2, 1), date(2021, 2, 28)),
            (5, "Второй", "a & b", 1.0, None, None),
        ],
    )


def test_selection_coverage_matches_brute_force(spark, input_dir):
    members_by_key = {
        member["member_key"]: member
        for member in landed(input_dir, "dimension_members")
    }
    replies = brute_force.get_latest_replies(input_dir)
    expected = []
    for row, document in brute_force.iter_readable_selections(input_dir):
        selected_members = [
            members_by_key[key]
            for key in document.get("selectedFilterIds") or []
            if key in members_by_key
        ]
        roles = ("region", "type", "month", "year")
        codes = (
            {
                member["code"]
                for member in selected_members
                if member["dim_role"] == role
            }
            for role in roles
        )
        requested = set(product(*codes))
        latest_message = replies.get(
            row["selection_id"], {"message_id": None, "reply": brute_force.Reply(None)}
        )
        entries = [
            (key[0][1], key[1][1], attrs[1], *entry)
            for key, attrs, obs in latest_message["reply"].series
            for entry in obs
        ]
        delivered = {entry[:4] for entry in entries if None not in entry}
        if requested:
            counts = map(
                len,
                (
                    requested,
                    requested & delivered,
                    requested - delivered,
                    delivered - requested,
                ),
            )
            expected.append(
                (row["selection_id"], latest_message["message_id"], *counts)
            )
    assert any(row[3] for row in expected)
    assert_same_rows(selections.selection_coverage(spark, input_dir), expected)


def compute_expected_backfill_summary(input_dir: str) -> list[tuple]:
    counts_by_month = {}
    for row in brute_force.read_replies(input_dir):
        values = [value for _, _, obs in row["reply"].series for _, value in obs]
        counts = counts_by_month.setdefault(
            row["fetched_at"].date().replace(day=1), Counter()
        )
        counts.update(messages=1, unreadable=int(row["reply"].status != "ok"))
        counts.update(rows=len(values), nulls=values.count(None))
    return [
        (
            month,
            counts["messages"],
            counts["unreadable"],
            counts["rows"],
            counts["rows"] - counts["nulls"],
        )
        for month, counts in counts_by_month.items()
    ]


def test_backfill_resumes_after_interruption_and_is_idempotent(
    spark, input_dir, tmp_path
):
    assert_same_rows(
        sdmx.sdmx_backfill_resume(spark, input_dir, str(tmp_path)),
        compute_expected_backfill_summary(input_dir),
    )
    paths_before = set(tmp_path.rglob("*"))
    assert_same_rows(
        sdmx.sdmx_backfill_resume(spark, input_dir, str(tmp_path)),
        compute_expected_backfill_summary(input_dir),
    )
    assert set(tmp_path.rglob("*")) == paths_before
