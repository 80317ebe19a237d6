import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from statloom.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, write_input_tables, override_spark_conf

# These events contain full query plans, which no test reads.
UNLOGGED_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
    for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            # Disable the C2 JIT compiler: its overhead outweighs the benefit for many short test queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[None]:
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["sample", "odd"])
def input_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample tables (default config) and the edge-case tables (cluster-like config)."""
    if request.param == "odd":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(f"{request.param}_dir")
