"""Tests common to all jobs: empty input handling, query plan scalability and CLI execution."""

import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from statloom.cli import main
from statloom.jobs import JOBS
from tests.support import run_selected_jobs, override_spark_conf

TABLE_JOBS = sorted(set(JOBS) - {"scan_dataset_files", "sdmx_file_panel_job"})
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir, request):
    """Run each selected job on empty tables and return futures of `(is_empty, plans)` keyed by job name.

    `plans` holds the physical plans of the job's result and of every DataFrame it writes.
    """
    write_plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def init_and_record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        # Streaming queries write from Spark-managed threads, so their plans are recorded under the None key.
        write_plans[spark.sparkContext.getLocalProperty("tested.job")].append(
            get_executed_plan(df)
        )
        original_init(writer, df)

    def run_job(name: str):
        spark.sparkContext.setLocalProperty("tested.job", name)
        result_df = JOBS[name](spark, empty_dir)
        return result_df.isEmpty(), [
            get_executed_plan(result_df),
            *write_plans[name],
            *write_plans[None],
        ]

    with override_spark_conf(
        spark, NO_BROADCAST_CONF
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_and_record_plan)
        return run_selected_jobs(request, run_job)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_avoids_cross_joins_and_global_windows_and_handles_empty_input(
    empty_results, name
):
    is_empty, plans = empty_results[name].result()
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        # Only partial aggregates (one row per task) may be shuffled to a single partition.
        assert not re.search(r"Exchange SinglePartition.*\n(?!.*partial_)", plan)
    assert is_empty


def test_scans_prune_unused_fields(spark, sample_dir, capsys):
    JOBS["chained_index"](spark, sample_dir).explain("formatted")
    (read_schema,) = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert "concept" not in read_schema and "delivery_id" not in read_schema


def test_cli_runs_job_with_options(spark, sample_dir, tmp_path):
    main(
        [
            "rate_change_points",
            sample_dir,
            "--run-date",
            "2031-02-03",
            "--save-as",
            str(tmp_path / "result"),
        ]
    )
    assert max(pq.read_table(tmp_path / "result")["date_to"].to_pylist()) == date(
        2031, 2, 3
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
