"""Tests for window functions over groups that are split into chunks."""

import time
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from statloom.operators.long_groups import (
    CHUNK_ROWS_SETTING,
    lead_value,
    group_sum,
    ordered_groups,
    lag_non_null,
    row_number,
    running_sum,
)
from statloom.operators.medians import compute_exact_medians
from tests.support import assert_same_rows, override_spark_conf


@pytest.fixture(scope="module")
def skewed_rows(spark):
    rng = Random(3)
    rows = [
        (
            rng.choice([None, "hot", "hot", str(key % 300)]),
            rng.choice([None, 1, 2]),
            key,
            key % 7,
        )
        for key in rng.sample(range(3000), 3000)
    ]
    return spark.createDataFrame(rows, "name string, major int, minor int, amount int")


@pytest.mark.parametrize(
    ("keys", "descending"), [(["name"], False), (["name"], True), ([], False)]
)
def test_chunked_window_matches_native_window(
    cluster_like, skewed_rows, keys, descending
):
    amount = F.col("amount")
    sparse_amount = F.when(F.col("minor") < 20, amount)
    chunked = ordered_groups(
        skewed_rows, keys, ["major", "minor"], descending
    ).with_columns(
        a=lag_non_null(sparse_amount),
        b=lead_value(amount),
        c=running_sum(amount),
        d=row_number(),
        e=group_sum(amount),
    )
    sort_order = F.desc if descending else F.asc
    window = Window.partitionBy(*keys).orderBy(sort_order("major"), sort_order("minor"))
    expected_df = skewed_rows.select(
        "*",
        F.last(sparse_amount, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead(amount).over(window),
        F.sum(amount).over(window),
        F.row_number().over(window),
        F.sum(amount).over(Window.partitionBy(*keys)),
    )
    assert_same_rows(chunked.rows(), expected_df)


def test_only_skewed_groups_are_chunked(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") < 100_000, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    with override_spark_conf(
        spark, {CHUNK_ROWS_SETTING: "1000", "spark.sql.shuffle.partitions": "32"}
    ):
        chunk_sizes_df = (
            ordered_groups(df, ["key"], ["id"]).chunked.groupBy("key", "_chunk").count()
        )
        max_chunk_size, chunked_keys = chunk_sizes_df.agg(
            F.max("count"), F.collect_set(F.when(F.col("_chunk") > 0, F.col("key")))
        ).first()
    assert max_chunk_size < 15_000
    assert chunked_keys == [0]


def test_planning_stays_fast_with_many_shuffle_partitions(spark, skewed_rows):
    start_time = time.monotonic()
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "100000"}):
        ordered_groups(skewed_rows, ["name"], ["major", "minor"]).with_columns(
            place=row_number()
        ).rows().explain()
    assert time.monotonic() - start_time < 30


def test_exact_medians(spark, cluster_like):
    rng = Random(5)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)]
        for size in (*range(1, 12), 400, 401)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    assert_same_rows(
        compute_exact_medians(df, ["key"], "value"),
        [(key, median(values)) for key, values in groups.items()],
    )
