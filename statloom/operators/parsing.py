"""Helpers for expensive per-row operations: avoid repeated evaluation and use all available cores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.session import estimate_size_bytes, get_shuffle_partitions

# Typical size of a Parquet row group, the smallest unit a scan can assign to a task.
ROW_GROUP_BYTES = 128 << 20
# Target bytes of compressed documents per task, which take a few seconds to parse.
BYTES_PER_TASK = 4 << 20


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns` so that each is evaluated exactly once per row.

    Predicate pushdown through a plain projection inlines the projected expression into the filter, so the
    same text is parsed again for every predicate on it. A generator prevents this, while filters on all
    other columns are still pushed down to the scan.
    """
    return rows.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))


def repartition_if_small(
    rows: DataFrame, read_from: DataFrame | None = None
) -> DataFrame:
    """Repartition `rows` evenly if the input is too small to use all cores.

    Size is estimated from the source table `read_from` if given, otherwise from `rows`.
    Spark sizes tasks by compressed bytes, but documents and arrays compress well and explode into many rows.
    Inputs with at least one row group per core are returned unchanged to avoid a shuffle.
    """
    size_bytes = estimate_size_bytes(rows if read_from is None else read_from)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= cores * ROW_GROUP_BYTES:
        return rows
    return rows.repartition(
        max(
            cores,
            min(
                size_bytes // BYTES_PER_TASK, get_shuffle_partitions(rows.sparkSession)
            ),
        )
    )
