"""Tests for the slices and request forms built from saved selections."""

from collections import Counter
from urllib.parse import parse_qsl

import pyarrow.parquet as pq

from statloom.plans.selections import (
    sdmx_selection_job,
    selection_request_forms,
    series_gap_selections,
)
from statloom.plans.selections.slices import read_slice
from statloom.plans.series import series_gaps
from statloom.sources.selections import read_selections
from tests import brute_force
from tests.support import assert_same_rows, landed, to_tuples


def test_slices_are_retrievable_and_ignored_filters_reported(spark, odd_dir, tmp_path):
    rows = to_tuples(sdmx_selection_job(spark, odd_dir, str(tmp_path)))
    largest_selection_id = Counter(row[0] for row in rows).most_common(1)[0][0]
    assert_same_rows(
        read_slice(spark, str(tmp_path), largest_selection_id),
        [row for row in rows if row[0] == largest_selection_id],
    )

    known_keys = {
        None,
        *(member["member_key"] for member in landed(odd_dir, "dimension_members")),
    }
    report = pq.read_table(tmp_path / "report").to_pylist()
    assert len(report) == len(landed(odd_dir, "selections"))
    assert {
        row["selection_id"]: row["ignored_filters"] for row in report if row["readable"]
    } == {
        row["selection_id"]: sorted(
            set(document.get("selectedFilterIds") or []) - known_keys
        )
        for row, document in brute_force.iter_readable_selections(odd_dir)
    }


def test_request_forms_decode_to_their_selections(spark, input_dir):
    rows = to_tuples(selection_request_forms(spark, input_dir))
    forms = {
        selection_id: parse_qsl(body, keep_blank_values=True)
        for selection_id, _, body in rows
    }
    fields = ("lineObjectIds", "columnObjectIds", "selectedFilterIds")
    assert forms == {
        row["selection_id"]: [
            ("id", str(row["dataset_id"])),
            *(
                (field, value)
                for field in fields
                for value in document.get(field) or []
                if value is not None
            ),
        ]
        for row, document in brute_force.iter_readable_selections(input_dir)
    }


def test_selection_must_be_a_single_json_object_with_string_arrays(spark):
    valid_cases = {
        " {}\n": [],
        '{"id": 7, "other": [1], "lineObjectIds": null}': [],
        '{"selectedFilterIds": ["1_\\u0032", null, "null"]}': ["1_2", None, "null"],
    }
    invalid_cases = [
        None,
        "",
        "null",
        "[{}]",
        "{}}",
        '{} {"x": 1}',
        "{},{}",
        "{}] [{}",
        "{},",
        "{'id': '1'}",
    ]
    invalid_cases += [
        f'{{"selectedFilterIds": {value}}}'
        for value in ("[1]", '["1_2", {}]', "[true]", "[[]]", '"1_2"')
    ]
    json_df = spark.createDataFrame(
        [(text,) for text in [*valid_cases, *invalid_cases]], "json_text string"
    )
    expected = [(True, filters) for filters in valid_cases.values()] + [
        (False, [])
    ] * len(invalid_cases)
    assert to_tuples(read_selections(json_df).select("readable", "filters")) == expected


def test_every_missing_month_is_requested_or_counted_as_unrequestable(spark, input_dir):
    total_gap_months = (
        series_gaps(spark, input_dir)
        .selectExpr("sum(floor(months_between(date_to, date_from)) + 1)")
        .first()[0]
    )
    requests = series_gap_selections(spark, input_dir).collect()
    assert (
        sum(row.missing_months + row.unrequestable_months for row in requests)
        == total_gap_months
    )
    assert all((row.json_text is None) == (row.missing_months == 0) for row in requests)
