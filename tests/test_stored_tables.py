"""Tests for table publishing, incremental merges and job working directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from statloom.files import write_record, read_record
from statloom.plain_sql import load_statement
from statloom.plans.rates.interval_table import IntervalTable
from statloom.plans.sdmx.upsert import ObservationTable
from statloom.plans.unified import publish_origins, unified_panel_job, get_unified_table
from statloom.sinks import publication
from statloom.sinks.merged import SEGMENTS_PER_COMPACTION, KeyedTable
from statloom.sinks.publication import PublishedTable
from statloom.sinks.workspace import new_shared_folder, scratch_store
from statloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    record_tasks,
    run_sql,
    parse_utc,
)


def test_unified_panel_contains_indicator_and_sdmx_rows(spark, input_dir, tmp_path):
    indicator_rows = [
        ("indicator", *row, False)
        for row in brute_force.build_indicator_panel(input_dir)
    ]
    sdmx_rows = [
        ("sdmx", key, kind, region, *rest, True)
        for key, region, kind, *rest in brute_force.build_sdmx_panel(input_dir)
    ]
    assert_same_rows(
        unified_panel_job(spark, input_dir, str(tmp_path)), indicator_rows + sdmx_rows
    )
    assert_same_rows(
        get_unified_table(spark, str(tmp_path)).read().where("origin = 'sdmx'"),
        sdmx_rows,
    )


def test_parquet_read_returns_consistent_snapshot_after_successful_and_failed_publishes(
    spark, tmp_path
):
    table = PublishedTable(
        spark, str(tmp_path / "panel"), "origin string, id bigint", "origin"
    )
    for _ in range(2):
        publish_origins(table, {"a": spark.range(2), "b": spark.range(1)})

    def fail_validation(staged_df):
        raise ValueError(f"{staged_df.count()} rows are too many")

    with pytest.raises(ValueError, match="columns"):
        publish_origins(table, {"a": spark.range(3).select(F.col("id").cast("string"))})
    with pytest.raises(ValueError, match="3 rows are too many"):
        table.replace(spark.range(3).withColumn("origin", F.lit("a")), fail_validation)
    with pytest.raises(Exception, match="midway"):
        publish_origins(
            table,
            {
                "a": spark.range(99).selectExpr(
                    "if(id < 98, id, raise_error('midway')) AS id"
                )
            },
        )
    assert_same_rows(spark.read.parquet(table.folder), [(0, "a"), (1, "a"), (0, "b")])

    publish_origins(table, {"a": spark.range(5, 6), "b": spark.range(0)})
    assert_same_rows(spark.read.parquet(table.folder), [(5, "a")])


def test_publish_failure_between_renames_does_not_lose_data(
    spark, tmp_path, monkeypatch
):
    table = PublishedTable(
        spark, str(tmp_path / "panel"), "origin string, id bigint", "origin"
    )
    publish_origins(table, {"a": spark.range(1)})
    original_rename = publication.rename

    def rename_then_fail(*args):
        original_rename(*args)
        raise ConnectionError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(publication, "rename", rename_then_fail)
        publish_origins(table, {"b": spark.range(1)})
    assert_same_rows(table.read(), [("a", 0)])
    publish_origins(table, {"b": spark.range(1)})
    assert_same_rows(table.read(), [("b", 0)])


def test_write_amplification_stays_low_after_table_grows(spark, tmp_path):
    def upsert_range(start: int, end: int, value: int) -> None:
        table.merge(
            spark.range(start, end, numPartitions=1).withColumn("value", F.lit(value))
        )

    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    upsert_range(0, 1, -1)
    upsert_range(0, 50_000, 0)
    with record_tasks(spark) as tasks:
        for value in range(1, 2 * SEGMENTS_PER_COMPACTION):
            upsert_range(value, value + 10, value)
    assert sum(task.written_rows for task in tasks) < 300
    assert len(table.paths()) <= SEGMENTS_PER_COMPACTION
    assert table.read().count() == 50_000
    assert_same_rows(
        table.read().where("value != 0").drop("written"),
        [(key, min(key, 15)) for key in range(1, 25)],
    )


def test_write_record_rejects_overwrite(spark, tmp_path):
    write_record(spark, str(tmp_path), "1", {"by": "first"})
    with pytest.raises(FileExistsError):
        write_record(spark, str(tmp_path), "1", {"by": "second"})
    assert read_record(spark, str(tmp_path), "1") == {"by": "first"}


def test_observation_upsert_handles_out_of_order_and_overlapping_batches(
    spark, odd_dir, tmp_path
):
    series_df = read_table(spark, odd_dir, "sdmx_series")
    for batch_filter in (
        "fetched_at >= '2024-07-01'",
        "dataset_id = 2",
        "false",
        "fetched_at <= '2024-10-01'",
    ):
        ObservationTable(spark, str(tmp_path)).merge(series_df.where(batch_filter))
    assert_same_rows(
        ObservationTable(spark, str(tmp_path)).read(),
        run_sql(odd_dir, load_statement("observation_upsert")),
    )


def test_merge_splits_and_updates_intervals_without_rewriting_other_sources(
    spark, tmp_path
):
    def make_rates_df(landed_at: str, *points: tuple):
        arrow_table = to_arrow_table(
            "rate_rows",
            [
                (0, source_id, parse_utc(landed_at), day, None, raw_value)
                for source_id, day, raw_value in points
            ],
        )
        return spark.createDataFrame(arrow_table)

    table = IntervalTable(spark, str(tmp_path))
    table.merge(
        make_rates_df(
            "2024-01-01",
            (1, "01.01.2020", "1"),
            (1, "09.01.2020", "2"),
            (2, "01.01.2020", "3"),
        )
    )
    with record_tasks(spark) as tasks:
        table.merge(
            make_rates_df(
                "2024-02-01",
                (1, "05.01.2020", "4"),
                (1, "09.01.2020", "5"),
                (1, "01.01.2020", "bad"),
            )
        )
    assert sum(task.written_rows for task in tasks) == 3
    assert_same_rows(
        table.read().select(
            "source_id", F.day("date_from"), F.day("date_to"), "value", "change"
        ),
        [
            (1, 1, 5, 1.0, "reclosed"),
            (1, 5, 9, 4.0, "inserted"),
            (1, 9, None, 5.0, "revalued"),
            (2, 1, None, 3.0, "unchanged"),
        ],
    )


def test_working_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_shared_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_shared_folder(spark, "x") != new_shared_folder(spark, "x")


def test_scratch_store_removes_only_its_own_tables_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_store(spark, "x") as store:
        assert store(spark.range(3)).count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_new_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
