"""Helpers for reading and writing Parquet outputs and reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)


def build_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer that overwrites the entire folder, regardless of the session's partition overwrite mode."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def overwrite(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite a Parquet folder with `rows` using the given writer `options`, and read it back."""
    build_overwrite_writer(rows, partition_by).options(**options).parquet(folder)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def overwrite_with_totals(
    rows: DataFrame, folder: str, **totals: Column
) -> tuple[DataFrame, dict]:
    """Like `overwrite`, but also compute the `totals` aggregates in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(total.alias(name) for name, total in totals.items())
    )
    return overwrite(observed, folder), observation.get


def write_report(rows: DataFrame, folder: str, **totals: Column) -> DataFrame:
    """Write a report for later inspection, log its `totals` and read it back."""
    report, metrics = overwrite_with_totals(rows, folder, **totals)
    logger.info(
        "%s: %s",
        folder,
        ", ".join(f"{name}={total or 0}" for name, total in metrics.items()),
    )
    return report


def read_partitions(
    spark: SparkSession, folder: str, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the partition `paths` of the table in `folder`. Return an empty DataFrame if there are none."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)
