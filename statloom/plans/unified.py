"""Entry point that runs the indicator and SDMX loads and publishes them as a single table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE, SITE_URL
from statloom.plans.indicators import indicator_panel_job
from statloom.plans.sdmx import sdmx_panel_job
from statloom.session import run_concurrently
from statloom.sinks.publication import PublishedTable
from statloom.sinks.workspace import new_shared_folder

__all__ = ["unified_panel_job"]

UNIFIED_SCHEMA = (
    "origin string, origin_id bigint, indicator string, region string, value double, date_from date,"
    " date_to date, end_inclusive boolean"
)


def unified_panel_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Run the indicator load and the SDMX load, and publish both panels partitioned by `origin`.

    `date_to` is exclusive for indicator intervals and inclusive for SDMX months, as flagged by `end_inclusive`.
    """
    output_dir = output_dir or new_shared_folder(spark, "unified-panel")
    indicator_df, sdmx_df = run_concurrently(
        spark,
        partial(
            indicator_panel_job,
            spark,
            input_dir,
            f"{output_dir}/indicator",
            run_date,
            site_url,
        ),
        partial(sdmx_panel_job, spark, input_dir, f"{output_dir}/sdmx"),
    )
    column_mapping = {
        "selection_id": "origin_id",
        "type_indicator": "indicator",
        "indicator_value": "value",
    }
    parts = {
        "indicator": indicator_df.withColumnRenamed(
            "source_id", "origin_id"
        ).withColumn("end_inclusive", F.lit(False)),
        "sdmx": sdmx_df.withColumnsRenamed(column_mapping).withColumn(
            "end_inclusive", F.lit(True)
        ),
    }
    table = get_unified_table(spark, output_dir)
    publish_origins(table, parts)
    return table.read()


def get_unified_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    """Return a handle for reading the table that `unified_panel_job` publishes in `output_dir`."""
    return PublishedTable(spark, f"{output_dir}/panel", UNIFIED_SCHEMA, "origin")


def publish_origins(table: PublishedTable, parts: dict[str, DataFrame]) -> None:
    """Union and publish `parts`, keyed by origin. Readers see the previous version until validation passes."""
    rows = table.spark.createDataFrame([], table.schema).limit(0)
    for origin, part in parts.items():
        origin_df = part.withColumn("origin", F.lit(origin))
        if sorted(origin_df.dtypes) != sorted(rows.dtypes):
            raise ValueError(
                f"the {origin} panel has the columns {origin_df.dtypes}, not {rows.dtypes}"
            )
        rows = rows.unionByName(origin_df)

    def validate_row_counts(staged: DataFrame) -> None:
        expected, actual = run_concurrently(
            table.spark,
            partial(_count_rows_by_origin, rows),
            partial(_count_rows_by_origin, staged),
        )
        if actual != expected:
            raise ValueError(f"wrote {actual} rows, but the loads gave {expected}")

    table.replace(rows, validate_row_counts)


def _count_rows_by_origin(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("origin").count().collect())
