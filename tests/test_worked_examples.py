"""Test jobs on small synthetic datasets against expected results hand-computed from each job's specification."""

from datetime import date, datetime
from itertools import product
from math import log

import pyarrow.parquet as pq
import pytest

from statloom.defaults import RUN_DATE
from statloom.functions.dates import MONTH_NAMES
from statloom.jobs import JOBS
from tests.support import (
    assert_same_rows,
    write_input_tables,
    run_selected_jobs,
    parse_utc,
)

MARCH = parse_utc("2024-03-01")
JULY = parse_utc("2024-07-01")
AUGUST = parse_utc("2024-08-01")
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def december_date(day: int) -> date:
    return date(2024, 12, day)


def record(
    record_id: int,
    fetched_at,
    region: str,
    month: str,
    *obs: tuple,
    delivery_id: int = 1,
) -> tuple:
    series_key = [("s_AREA", region), ("s_KIND", "01")]
    return (
        record_id,
        delivery_id,
        1,
        fetched_at,
        series_key,
        [("EI", "%"), ("PERIOD", month)],
        list(obs),
    )


TABLES = {
    "source_catalog": [
        (1, "Rate", "rate", "", None, "base_rate"),
        (2, "Base", "quote", "", None, "base_quote"),
        (3, "Other", "quote", "", None, "other"),
    ],
    "rate_rows": [
        (1, 1, MARCH, "20.02.2024", None, "9"),
        *[(2, 1, JULY, "20.02.2024", None, "5,5")] * 2,
        (3, 1, MARCH, "25.02.2024", None, "7.5"),
        (4, 1, MARCH, "01.03.2024", None, "7,50"),
        (5, 1, AUGUST, "01.03.2024", None, "n/a"),
        (6, 1, MARCH, "30.02.2024", None, "1"),
        (7, 2, MARCH, "30.12.2024", "10", "20"),
        (8, 3, MARCH, "29.12.2024", "0", "8"),
        (9, 3, MARCH, "31.12.2024", "100", "600"),
    ],
    "dimension_members": [
        ("r_1", "region", "A", "Озёрная область"),
        ("r_2", "region", "B", "Край"),
        ("r_3", "region", "C", "ДАЛЬНИЙ ОКРУГ"),
    ],
    "sheet_rows": [
        (1, 2, 4, MARCH, None, ["31.12.2024", "note", "30.11.2024"]),
        (1, 3, 4, MARCH, "ДАЛЬНИЙ ОКРУГ", ["40", "", "20"]),
        *[(1, 4, 4, MARCH, "Озерная обл.", ["30", "1", "20", "surplus"])] * 2,
        (1, 5, 4, MARCH, "Краи", ["9"]),
        (2, 2, 4, JULY, None, ["31.12.2024"]),
        (2, 3, 4, JULY, "Озерная обл.", [""]),
        (2, 4, 4, JULY, "Краи", ["10"]),
    ],
    "sdmx_series": [
        *[record(1, MARCH, "A", "январь", ("2024", "110"))] * 2,
        record(2, MARCH, "A", "февраль"),
        record(3, MARCH, "A", "февраль", ("2024", "1"), ("2024", "50")),
        record(4, MARCH, "A", "март", ("2024", "-")),
        record(5, MARCH, "A", "апрель", ("2024", "120")),
        record(6, MARCH, "B", "январь", ("2024", "110,0")),
        record(7, MARCH, "C", "январь", ("2024", "999")),
        record(8, JULY, "A", "апрель", ("2024", "130"), delivery_id=2),
        record(9, AUGUST, "A", "апрель", ("2024", "130,0"), delivery_id=3),
    ],
    "code_lists": [
        (
            1,
            1,
            1,
            MARCH,
            "s_AREA",
            [("A", "Z", [" first "]), ("A", None, ["second"]), ("D", "D", [])],
        ),
        (2, 1, 1, MARCH, "s_KIND", [("01", None, ["index"])]),
        (3, 1, 1, MARCH, "sXAREA", None),
        (4, 1, 1, MARCH, "s_area", []),
        (5, 2, 1, JULY, "s_AREA", [("A", None, ["renamed"])]),
    ],
}
FEB_20 = date(2024, 2, 20)
FEB_25 = date(2024, 2, 25)
NOV_30 = date(2024, 11, 30)
# Job name -> (filter condition, select expressions, expected rows).
EXAMPLES = {
    "rate_daily_fill": (
        "source_id = 3",
        "day(calendar_date), value, age_days",
        [(29, 8.0, 0), (30, 8.0, 1), (31, 600.0, 0)],
    ),
    "rate_monthly_summary": (
        "month(month_start) IN (2, 4)",
        "covered_days, mean_value, min_value, close_value, points",
        [(10, 6.5, 5.5, 7.5, 2), (30, 7.5, 7.5, 7.5, 0)],
    ),
    "rate_change_points": (
        "source_id = 1",
        "date_from, date_to, value, previous_value, points",
        [(FEB_20, FEB_25, 5.5, None, 1), (FEB_25, RUN_DATE, 7.5, 5.5, 2)],
    ),
    "rate_interval_merge": (
        "source_id = 1",
        "date_to, value, change",
        [(FEB_25, 5.5, "revalued"), (MAR, 7.5, "unchanged"), (None, 7.5, "unchanged")],
    ),
    "rate_row_validation": (
        "source_id = 1",
        "row_id, status",
        [
            (1, "superseded"),
            (2, "current"),
            (3, "current"),
            (4, "current"),
            (5, "bad_number"),
            (6, "bad_date"),
        ],
    ),
    "quote_volatility": (
        "source_id = 3",
        "price, price_ratio, volatility, peak_ratio",
        [(8.0, None, None, 1.0), (6.0, 0.75, None, 0.75)],
    ),
    "quote_cross_rates": (
        "true",
        "price, base_date, cross_rate",
        [(8.0, None, None), (6.0, december_date(30), 3.0)],
    ),
    "panel_row_ordinal": (
        "true",
        "ordinal, day(date_from)",
        [(1, 31), (2, 30), (3, 29), (4, 1), (5, 25), (6, 20)],
    ),
    "panel_snapshot": (
        "source_id IN (1, 4)",
        "region, month(snapshot_date), value",
        [
            ("", 3, 7.5),
            ("", 6, 7.5),
            ("", 9, 7.5),
            ("", 12, 7.5),
            ("Краи", 12, 10.0),
            ("Озерная обл.", 12, 30.0),
        ],
    ),
    "matrix_unpivot": (
        "sheet_id = 1",
        "row_no, col_pos, value, date_to",
        [
            (4, 1, 30.0, RUN_DATE),
            (4, 3, 20.0, december_date(31)),
            (5, 1, 9.0, RUN_DATE),
            (5, 3, None, december_date(31)),
        ],
    ),
    "dense_grid": (
        "true",
        "cell_date, value, sheet_id",
        [
            (NOV_30, 20.0, 1),
            (december_date(31), 30.0, 1),
            (NOV_30, None, None),
            (december_date(31), 10.0, 2),
        ],
    ),
    "matrix_growth_and_share": (
        "true",
        "value, month_ratio, share, value_rank",
        [(20.0, None, 1.0, 1), (30.0, 1.5, 0.75, 1), (10.0, None, 0.25, 2)],
    ),
    "matrix_currency_conversion": (
        "true",
        "value, converted",
        [(20.0, None), (30.0, 15.0), (10.0, 5.0)],
    ),
    "matrix_rollup_reconcile": (
        "true",
        "summed, missing_cells, agrees",
        [(39.0, 0, False), (20.0, 1, True)],
    ),
    "region_name_matching": (
        "true",
        "region_code, distance",
        [("A", 0), ("B", 1), ("C", 0)],
    ),
    "series_gaps": (
        "true",
        "region_code, date_from, date_to, months",
        [("A", MAR, date(2024, 3, 31), 1)],
    ),
    "series_gap_selections": (
        "true",
        "missing_months, unrequestable_months, json_text",
        [(0, 1, None)],
    ),
    "gap_interpolation": ("filled", "month_start, value", [(MAR, 90.0)]),
    "chained_index": (
        "region_code = 'A'",
        "month_start, base_month, chained",
        [
            (JAN, date(2023, 12, 1), 110.0),
            (FEB, date(2023, 12, 1), 55.0),
            (APR, MAR, 130.0),
        ],
    ),
    "period_rollup": (
        "region_code = 'A'",
        "grain, months, complete, mean_value, close_value",
        [
            ("quarter", 2, False, 80.0, 50.0),
            ("quarter", 1, False, 130.0, 130.0),
            ("year", 3, False, 290 / 3, 130.0),
        ],
    ),
    "year_month_matrix": (
        "region_code = 'A'",
        "m01, m02, m03, m04, m12",
        [(110.0, 50.0, None, 130.0, None)],
    ),
    "region_ranking": (
        "month(month_start) = 1",
        "region_code, value_rank, regions",
        [("A", 1, 2), ("B", 1, 2)],
    ),
    "observation_revisions": (
        "month(month_start) = 4",
        "version_no, value, previous_value, known_from, known_to",
        [(1, 120.0, None, MARCH, JULY), (2, 130.0, 120.0, JULY, None)],
    ),
    "vintage_snapshot": (
        "revised",
        "month_start, known_value, final_value",
        [(APR, 120.0, 130.0)],
    ),
    "observation_upsert": (
        "month(month_start) = 4",
        "value, delivery_id, fetched_at, first_fetched_at",
        [(130.0, 3, AUGUST, MARCH)],
    ),
    "observations_with_rates": (
        "region_code = 'A'",
        "month_start, mean_rate, close_rate",
        [(JAN, None, None), (FEB, 6.5, 7.5), (APR, 7.5, 7.5)],
    ),
    "archive_decode": (
        "true",
        "record_id, region, indicator_value",
        [
            (1, "first", 110.0),
            (3, "first", 1.0),
            (3, "first", 50.0),
            (4, "first", None),
            (5, "first", 120.0),
        ],
    ),
    "observation_quarantine": (
        "true",
        "record_id, reason",
        [
            (2, "no_obs"),
            (4, "bad_number"),
            *((record_id, "unknown_region") for record_id in (6, 7, 9)),
            (8, "unknown_type"),
        ],
    ),
    "key_by_concept": (
        "record_id = 1",
        "region_code, goods_code, unit_text, month_no",
        [("A", None, "%", 1)],
    ),
    "positional_zip": (
        "delivery_id = 1 AND ordinal <= 4",
        "key_record_id, obs_record_id, value_text, aligned",
        [
            (1, 1, "110", True),
            (2, 3, "1", False),
            (3, 3, "50", True),
            (4, 4, "-", True),
        ],
    ),
    "codelist_integrity": (
        "true",
        "code, entries, labels, unlabelled, orphan, own_parent",
        [("A", 2, 2, False, True, False), ("D", 1, 0, True, False, True)],
    ),
    "codelist_pattern_match": (
        "concept = 's_AREA'",
        "list_id, is_exact",
        [(1, True), (3, False), (5, True)],
    ),
    "concept_per_position": (
        "key_pos = 1",
        "concept, concepts, entries, stray_entries",
        [("s_AREA", 1, 9, 0)],
    ),
    "member_usage": (
        "concept = 's_AREA'",
        "code, records, listed, label",
        [
            ("A", 7, True, "renamed"),
            ("B", 1, False, None),
            ("C", 1, False, None),
            ("D", 0, True, None),
        ],
    ),
    "code_label_history": (
        "code = 'A'",
        "label, valid_to",
        [("first", JULY), ("renamed", None)],
    ),
    "stream_rate_intervals": (
        "source_id = 1",
        "date_to, value",
        [(FEB_25, 5.5), (MAR, 7.5), (RUN_DATE, 7.5)],
    ),
    "stream_latest_observation": (
        "region_code < 'C'",
        "month_start, value, previous_month, previous_value",
        [(APR, 130.0, FEB, 50.0), (JAN, 110.0, None, None)],
    ),
    "stream_arrival_windows": (
        "records > 1",
        "fetch_date, records, observations, bad_numbers",
        [(MAR, 7, 7, 1)],
    ),
    "stream_decode_join": (
        "record_id IN (1, 6, 8)",
        "region, type_indicator, status",
        [
            ("first", "index", "decoded"),
            (None, "index", "waiting"),
            ("renamed", None, "waiting"),
        ],
    ),
}

# Three years of data for three regions. The index is 100 except in January, when the base quote doubles.
JANUARY_INDICES = {"A": "200", "B": "50", "C": "100"}
YEARS = ("2020", "2021", "2022")
LONGER_TABLES = {
    "sdmx_series": [
        (
            *(record_id, 1, 1, MARCH),
            [("s_AREA", region), ("s_KIND", "01"), ("s_GOODS", "tea")],
            [("EI", "%"), ("PERIOD", month)],
            [
                (year, JANUARY_INDICES[region] if month == "январь" else "100")
                for year in YEARS
            ],
        )
        for record_id, (region, month) in enumerate(
            product(JANUARY_INDICES, MONTH_NAMES)
        )
    ],
    "code_lists": [
        (
            1,
            1,
            1,
            MARCH,
            "s_GOODS",
            [("tea", "food", []), ("food", "gone", []), ("x", "x", [])],
        )
    ],
    "source_catalog": [
        (1, "Rate", "rate", "", None, "base_quote"),
        (0, "Base", "quote", "", None, "base_quote"),
    ],
    "rate_rows": [
        (row_id, 0, MARCH, f"01.01.{2019 + row_id}", None, str(2**row_id))
        for row_id in range(4)
    ],
    "dimension_members": [
        ("r_1", "region", "A", "Край"),
        ("m_1", "month", "январь", ""),
        ("y_1", "year", "2020", ""),
    ],
    "selections": [
        (
            1,
            1,
            '{"lineObjectIds":["y"],"columnObjectIds":["r"],"selectedFilterIds":["r_1","m_1","_"]}',
        )
    ],
    "sheet_rows": [
        (1, 2, 4, MARCH, None, ["01.01.2020", "01.02.2020"]),
        (1, 3, 4, MARCH, "Край", ["10", "30"]),
        (1, 4, 4, MARCH, "край", ["1", "2"]),
    ],
    "fetched_pages": [
        (1, 1, AUGUST, "a"),
        (2, 1, JULY, "b"),
        (3, 1, MARCH, "a"),
        (4, 1, JULY, "b"),
        (5, 9, JULY, ""),
    ],
    "staged_csv": [
        (1, 1, MARCH, "Дата,Ставка\n01.01.2024,1\n01.02.2024,2\n01.03.2024,3"),
        (2, 1, JULY, "Дата,Ставка"),
        (
            3,
            1,
            AUGUST,
            "Дата,Ставка\n01.01.2024,9\n01.01.2024,1.0\n01.02.2024,x\n01.04.2025,4",
        ),
    ],
    "events": [
        (event_id, day and datetime(2024, 1, day), 1, "", 0.0, "")
        for event_id, day in enumerate([5, 3, 3, None])
    ],
}
LONGER_EXAMPLES = {
    "year_over_year": (
        "year(month_start) = 2020",
        "yearly_index",
        [(200.0,), (50.0,), (100.0,)],
    ),
    "seasonal_adjustment": (
        "value = 200",
        "trend, factor, adjusted",
        [(None, 24 / 13, 1300 / 12), *[(1300 / 12, 24 / 13, 1300 / 12)] * 2],
    ),
    "series_outliers": (
        "true",
        "value, median_value, mad",
        [(200.0, 100.0, 0.0), (50.0, 100.0, 0.0)] * 3,
    ),
    "region_correlation": (
        "months = 36",
        "region_b, correlation",
        [("B", -1.0), ("C", None), ("C", None)],
    ),
    "quote_pass_through": (
        "region_code < 'C'",
        "slope, intercept",
        [(100 / log(2), 100.0), (-50 / log(2), 100.0)],
    ),
    "matrix_real_growth": (
        "true",
        "nominal_ratio, price_index, real_ratio",
        [(3.0, 200.0, 1.5), (2.0, None, None)],
    ),
    "code_hierarchy_closure": (
        "true",
        "code, ancestor_code, depth, meets_cycle",
        [
            ("tea", "tea", 0, False),
            ("tea", "food", 1, False),
            ("food", "food", 0, False),
            ("x", "x", 0, True),
        ],
    ),
    "goods_hierarchy_rollup": (
        "month_start = '2020-01-01'",
        "group_code, observations, mean_value, min_value",
        [("tea", 3, 350 / 3, 50.0), ("food", 3, 350 / 3, 50.0)],
    ),
    "selection_members": (
        "true",
        "dim_id, axis, code",
        [("r", "column", "A"), ("m", None, "январь"), (None,) * 3],
    ),
    "sdmx_selection_job": (
        "true",
        "record_id, obs_pos, value",
        [(0, 1, 200.0), (0, 2, 200.0), (0, 3, 200.0)],
    ),
    "selection_crosstab": (
        "true",
        "line_key, column_key, entries",
        [(year, "A", 1) for year in YEARS],
    ),
    "catalog_health": (
        "true",
        "source_id, catalogued, fetches, failed_fetches, age_days, versions, name_clash",
        [
            (0, True, 0, 0, None, 0, True),
            (1, True, 4, 0, 153, 2, True),
            (9, False, 1, 1, None, 0, False),
        ],
    ),
    "stream_page_changes": (
        "true",
        "version_no, fetch_id, fetches",
        [(1, 3, 1), (2, 2, 2), (3, 1, 1)],
    ),
    "staged_file_diff": (
        "true",
        "previous_file_id, change, old_value, new_value",
        [(1, "changed", 2.0, None), (1, "removed", 3.0, None), (1, "added", None, 4.0)],
    ),
    "staged_panel_job": (
        "true",
        "value, date_to",
        [(9.0, JAN), (1.0, FEB), (None, date(2025, 4, 1)), (4.0, RUN_DATE)],
    ),
    "panel_interval_audit": (
        "true",
        "panel_rows, regions, null_values, empty_intervals, reversed_intervals, repeated_keys",
        [(0, 0, 0, 0, 0, 0), (4, 0, 1, 1, 1, 1)],
    ),
    "single_series_intervals": (
        "true",
        "event_id, day(valid_to)",
        [(1, 3), (2, 5), (0, None)],
    ),
}
ALL_EXAMPLES = EXAMPLES | LONGER_EXAMPLES


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.fixture(scope="module")
def example_results(spark, example_dir, tmp_path_factory, request):
    longer_dir = write_input_tables(tmp_path_factory.mktemp("longer"), **LONGER_TABLES)

    def run_job(name: str):
        condition, select_exprs, _ = ALL_EXAMPLES[name]
        result_df = JOBS[name](spark, example_dir if name in EXAMPLES else longer_dir)
        return (
            result_df.where(condition).selectExpr(*select_exprs.split(", ")).toArrow()
        )

    return run_selected_jobs(request, run_job)


@pytest.mark.parametrize("name", ALL_EXAMPLES)
def test_job_returns_expected_rows(example_results, name):
    assert_same_rows(example_results[name].result(), ALL_EXAMPLES[name][2])


def test_rejected_rate_rows_are_quarantined_with_raw_values(
    spark, example_dir, tmp_path
):
    JOBS["rate_row_validation"](spark, example_dir, str(tmp_path))
    assert_same_rows(
        pq.read_table(
            tmp_path / "quarantine", columns=["date_text", "value_text", "status"]
        ),
        [("01.03.2024", "n/a", "bad_number"), ("30.02.2024", "1", "bad_date")],
    )


def test_accepted_observations_are_written_with_typed_columns(
    spark, example_dir, tmp_path
):
    JOBS["observation_quarantine"](spark, example_dir, str(tmp_path))
    assert_same_rows(
        pq.read_table(
            tmp_path / "entries" / "outcome=accepted",
            columns=["record_id", "month_start", "value"],
        ),
        [(1, JAN, 110.0), (3, FEB, 1.0), (3, FEB, 50.0), (5, APR, 120.0)],
    )


def test_records_dropped_for_unknown_codes_are_counted(spark, example_dir, caplog):
    with caplog.at_level("INFO", "statloom"):
        JOBS["archive_decode"](spark, example_dir)
    assert "records=9, dropped_for_unknown_codes=4" in caplog.text
