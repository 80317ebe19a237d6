"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from pathlib import Path

import pytest

import statloom
from statloom.jobs import JOBS
from statloom.plain_sql import load_statement
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_selected_jobs,
    run_sql,
    override_spark_conf,
)

JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(statloom.__file__).parent.rglob("*.sql")} & set(JOBS)
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def results(spark, request):
    """Return the input directory and each job's result, using cluster-like settings for the "odd" dataset only."""
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    with override_spark_conf(
        spark, CLUSTER_LIKE_CONF if request.param == "odd" else {}
    ):
        return input_dir, run_selected_jobs(
            request, lambda name: JOBS[name](spark, input_dir).toArrow()
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name):
    input_dir, futures_by_job = results
    expected = run_sql(input_dir, load_statement(name))
    actual = futures_by_job[name].result()
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert [data_type.id for data_type in actual.schema.types] == [
        data_type.id for data_type in expected.schema.types
    ]
    assert_same_rows(actual, expected)
