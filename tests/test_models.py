"""Tests for estimates and fitted models against dense solvers, exact counts and held-out months."""

from collections import defaultdict
from datetime import date
from itertools import product
from math import ceil, floor
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest

from statloom.functions.dates import MONTH_NAMES
from statloom.plain_sql import load_statement
from statloom.plans import matrices, models, series
from statloom.plans.models.clusters import k_means
from tests.support import (
    assert_same_rows,
    write_input_tables,
    run_sql,
    to_tuples,
    parse_utc,
)

FIRST_YEAR = 2020


def month_start(month: int) -> date:
    return date(FIRST_YEAR + month // 12, month % 12 + 1, 1)


def write_series(
    directory, values_by_series: dict[tuple, list], type_code: str = "01"
) -> str:
    """Write monthly input series keyed by (region, goods), starting in January 2020. None marks a missing month."""
    records = [
        (
            [("s_AREA", region), ("s_KIND", type_code), ("s_GOODS", goods)],
            [("EI", "%"), ("PERIOD", MONTH_NAMES[month % 12])],
            [(str(month_start(month).year), f"{value:.6f}")],
        )
        for (region, goods), values in values_by_series.items()
        for month, value in enumerate(values)
        if value is not None
    ]
    return write_input_tables(
        directory,
        sdmx_series=[
            (key, 1, 1, parse_utc("2024-12-01"), *record)
            for key, record in enumerate(records)
        ],
    )


def load_observed_series(input_dir: str) -> dict[tuple, dict[int, float]]:
    values_by_series = defaultdict(dict)
    for row in to_tuples(run_sql(input_dir, load_statement("current_observations"))):
        values_by_series[row[:4]][
            (row[4].year - FIRST_YEAR) * 12 + row[4].month - 1
        ] = row[5]
    return values_by_series


def generate_seasonal_series(num_months: int) -> dict[tuple, list]:
    """Generate series for four goods with distinct seasonal peaks in 25 regions, with noise and decimal-shift errors."""
    rng = np.random.default_rng(1)
    values_by_series = {}
    for region, goods in product(range(25), range(4)):
        values = (
            100.4
            + np.sin((np.arange(num_months) + 3 * goods) * np.pi / 6)
            + rng.normal(0, 0.25, num_months)
        )
        values_by_series[str(region), str(goods)] = list(
            np.where(rng.random(num_months) < 0.01, values * 10, values)
        )
    return values_by_series


def test_trend_solves_the_penalised_least_squares_problem(spark, input_dir):
    expected = []
    for key, values in load_observed_series(input_dir).items():
        if len(values) >= 24:
            months = range(min(values), max(values) + 1)
            second_differences = np.diff(np.eye(len(months)), 2, axis=0)
            observed_mask = np.diag([float(month in values) for month in months])
            system_matrix = (
                observed_mask + 14_400 * second_differences.T @ second_differences
            )
            trend = np.linalg.solve(
                system_matrix, [values.get(month, 0) for month in months]
            ).tolist()
            expected += [
                (*key, month_start(month), values.get(month), level)
                for month, level in zip(months, trend)
            ]
    assert any(row[5] is None for row in expected)
    assert_same_rows(
        models.series_smooth_trend(spark, input_dir), expected, tolerance=1e-7
    )


def test_two_way_fill_matches_dense_least_squares_fit(spark, input_dir):
    cells_by_source = defaultdict(dict)
    for source_id, region, day, value, _ in to_tuples(
        run_sql(input_dir, load_statement("current_cells"))
    ):
        cells_by_source[source_id][region, day] = value
    expected = []
    for source_id, cells in cells_by_source.items():
        positive_cells = [cell for cell, value in cells.items() if value > 0]
        regions, days = (
            sorted({cell[axis] for cell in positive_cells}) for axis in (0, 1)
        )
        features = {
            cell: np.array([float(name in cell) for name in regions + days])
            for cell in product(regions, days)
        }
        design_matrix = np.array([features[cell] for cell in positive_cells]).reshape(
            len(positive_cells), len(regions + days)
        )
        pseudoinverse = np.linalg.pinv(design_matrix)
        effects = pseudoinverse @ np.log([cells[cell] for cell in positive_cells])
        for cell in set(features) - set(cells):
            if np.allclose(
                pseudoinverse @ (design_matrix @ features[cell]), features[cell]
            ):
                expected.append(
                    (source_id, *cell, float(np.exp(features[cell] @ effects)))
                )
    assert expected
    assert_same_rows(
        matrices.matrix_two_way_fill(spark, input_dir), expected, tolerance=1e-8
    )


def test_two_way_fill_only_imputes_within_connected_components(spark, tmp_path):
    cells_by_label = {
        None: [f"01.0{month}.2020" for month in range(1, 6)],
        "a": ["1", "2", None, None, "0"],
        "b": ["10", None, "-1"],
        "c": [None, None, "3", "9"],
        "d": [None, None, None, "3"],
        "e": ["0"],
    }
    rows = [
        (1, row_no, 1, parse_utc("2024-01-01"), *row)
        for row_no, row in enumerate(cells_by_label.items(), 2)
    ]
    assert_same_rows(
        matrices.matrix_two_way_fill(
            spark, write_input_tables(tmp_path, sheet_rows=rows)
        ),
        [(1, "b", date(2020, 2, 1), 20.0), (1, "d", date(2020, 3, 1), 1.0)],
    )


def test_blockwise_correlations_match_sql_and_are_null_for_constant_series(
    spark, tmp_path
):
    values_by_series = {
        key: values
        for key, values in generate_seasonal_series(30).items()
        if key[1] == "0"
    }
    values_by_series |= {
        ("flat", "0"): [100.1] * 26 + [5],
        ("short", "0"): [*range(26)],
        ("late", "0"): [None] * 5 + [*range(25)],
    }
    input_dir = write_series(tmp_path, values_by_series)
    expected = run_sql(input_dir, load_statement("region_correlation"))
    assert expected["correlation"].null_count == 1
    assert_same_rows(
        series.region_correlation(spark, input_dir, block_size=4), expected
    )


def test_approx_distinct_counts_are_within_tolerance(spark, input_dir):
    groups = defaultdict(set)
    for key, values in load_observed_series(input_dir).items():
        for day in map(month_start, values):
            for group in (("region", key[1]), ("year", str(day.year)), ("all", "")):
                groups[group].add((key, day))
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(series.approx_series_counts(spark, input_dir))
    }
    assert estimates.keys() == groups.keys()
    for group, pairs in groups.items():
        keys, days = zip(*pairs)
        assert estimates[group][:2] == pytest.approx(
            (len(set(keys)), len(pairs)), rel=0.03, abs=1
        )
        assert estimates[group][2:] == (min(days), max(days))


def test_approx_quantiles_are_within_rank_tolerance(spark, input_dir):
    groups = defaultdict(list)
    for key, values in load_observed_series(input_dir).items():
        for month, value in values.items():
            groups[key[2], month_start(month)].append(value)
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(series.approx_value_quantiles(spark, input_dir))
    }
    assert estimates.keys() == groups.keys()
    for group, (size, *quantiles) in estimates.items():
        assert size == len(groups[group])
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            start = max(floor((probability - 0.01) * size) - 1, 0)
            end = ceil((probability + 0.01) * size)
            assert quantile in sorted(groups[group])[start:end]


def test_forecasts_beat_median_baseline_on_held_out_months(spark, sample_dir, tmp_path):
    forecasts_df = models.index_forecast(spark, sample_dir, str(tmp_path))
    expected = []
    for key, values in load_observed_series(sample_dir).items():
        training_values = [value for month, value in values.items() if month < 48]
        if key[2] == "01" and len(training_values) >= 24:
            expected += [
                (*key, month_start(month), values.get(month), median(training_values))
                for month in range(48, 54)
            ]
    assert_same_rows(forecasts_df.drop("forecast"), expected)

    held_out = [row[5:] for row in to_tuples(forecasts_df) if row[6] is not None]
    errors = [
        median(abs(row[column] - row[1]) for row in held_out) for column in (0, 2)
    ]
    assert errors[0] <= 0.8 * errors[1]
    assert to_tuples(pq.read_table(tmp_path / "report")) == [
        pytest.approx((len(held_out), *errors), rel=0.1)
    ]


def test_forecasts_ignore_held_out_data_and_cover_unseen_calendar_months(
    spark, tmp_path
):
    training_series = generate_seasonal_series(48) | {
        ("0", "autumn"): ([None] * 6 + [101] * 6) * 4
    }
    forecasts = [
        to_tuples(models.index_forecast(spark, input_dir).drop("actual"))
        for input_dir in (
            write_series(tmp_path / "without", training_series),
            write_series(
                tmp_path / "with",
                {key: values + [500] * 8 for key, values in training_series.items()},
            ),
        )
    ]
    assert sorted(forecasts[0]) == sorted(forecasts[1])
    assert [row[5] for row in forecasts[0] if row[3] == "autumn"] == [101] * 6


def test_seasonal_profiles_and_centroid_distances(spark, input_dir, tmp_path):
    expected_profiles = {}
    for key, values in load_observed_series(input_dir).items():
        values_by_month = [
            [value for month, value in values.items() if month % 12 == calendar_month]
            for calendar_month in range(12)
        ]
        if key[2] == "01" and min(map(len, values_by_month)) >= 3:
            expected_profiles[key] = np.clip(
                [
                    median(month_values) - median(values.values())
                    for month_values in values_by_month
                ],
                -5,
                5,
            )
    rows = to_tuples(models.seasonal_profile_clusters(spark, input_dir, str(tmp_path)))
    centroids = dict(to_tuples(pq.read_table(tmp_path / "centres")))
    assert expected_profiles and sorted(row[:4] for row in rows) == sorted(
        expected_profiles
    )
    for *key, profile, cluster, distance in rows:
        assert profile == pytest.approx(expected_profiles[tuple(key)], abs=1e-12)
        members = [row[4] for row in rows if row[5] == cluster]
        assert centroids[cluster] == pytest.approx(np.mean(members, axis=0), abs=1e-12)
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(profile, centroids[cluster])), abs=1e-12
        )


def test_clusters_recover_seasonality_regardless_of_partitioning(
    spark, tmp_path, request
):
    input_dir = write_series(tmp_path, generate_seasonal_series(48))
    baseline_rows = sorted(
        to_tuples(models.seasonal_profile_clusters(spark, input_dir))
    )
    assert sorted(
        cluster for _, cluster in {(row[3], row[5]) for row in baseline_rows}
    ) == [0, 1, 2, 3]
    request.getfixturevalue("cluster_like")
    assert (
        sorted(to_tuples(models.seasonal_profile_clusters(spark, input_dir)))
        == baseline_rows
    )


@pytest.mark.parametrize("noise", [0, 0.002])
def test_k_means_separates_rare_profiles_in_imbalanced_data(spark, noise):
    level_expr = f"if(id < 6, array(-5, 3, 5)[int(id % 3)], {noise} * (id % 5))"
    profiles_df = spark.range(200_000).selectExpr(
        "id", f"array_repeat(double({level_expr}), 12) AS profile"
    )
    _, centroids = k_means(profiles_df, 4)
    assert sorted(centroid[0] for centroid in centroids.values()) == pytest.approx(
        [-5, 2 * noise, 3, 5], abs=1e-4
    )


def test_k_means_inertia_is_near_brute_force_optimum(spark):
    points = np.random.default_rng(1).uniform(-5, 5, (8, 12))

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == label].var(axis=0).sum() * np.sum(labels == label)
            for label in set(labels)
        )

    clustered_df, _ = k_means(
        spark.createDataFrame(
            enumerate(points.tolist()), "id int, profile array<double>"
        ),
        4,
    )
    predicted_labels = np.array([row.cluster for row in sorted(clustered_df.collect())])
    assert 0.8 * compute_inertia(predicted_labels) <= min(
        compute_inertia(np.array([0, *other_labels]))
        for other_labels in np.ndindex(*[4] * 7)
    )


def test_splicing_only_adjusts_for_rebasing(spark, tmp_path):
    true_values = 500 * np.exp(
        np.cumsum(np.random.default_rng(2).normal(0.01, 0.004, 60))
    )
    months = np.arange(60)
    rebased_twice = (
        true_values * np.where(months >= 20, 1.3, 1) * np.where(months >= 45, 0.001, 1)
    )
    with_typos = true_values * [
        {0: 10, 7: 0, 15: 10, 16: 0, 30: 0.1, 40: 10, 41: 10, 59: 10}.get(month, 1)
        for month in months
    ]
    values_by_region = {
        "twice": list(rebased_twice),
        "typos": list(with_typos),
        "gap": [*true_values[:10], *[None] * 30, *true_values[40:]],
        "soaring": list(true_values * 1.2**months * np.where(months >= 30, 0.01, 1)),
        "short": [1, 1, 5, 5],
    }
    input_dir = write_series(
        tmp_path,
        {(region, ""): values for region, values in values_by_region.items()},
        type_code="10",
    )
    rows = sorted(models.series_rebase_splice(spark, input_dir).collect())
    assert len(rows) == sum(
        value is not None for values in values_by_region.values() for value in values
    )
    assert [
        (row.region_code, row.month_start, row.base_no) for row in rows if row.rebased
    ] == [
        ("soaring", month_start(30), 2),
        ("twice", month_start(20), 2),
        ("twice", month_start(45), 3),
    ]
    assert [row.spliced for row in rows if row.region_code == "twice"] == pytest.approx(
        true_values * 0.0013, rel=0.02
    )
    assert all(
        row.spliced == row.value
        for row in rows
        if row.region_code in ("typos", "gap", "short")
    )
