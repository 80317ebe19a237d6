"""Split an archive into batches by the UTC calendar month or quarter of `fetched_at`."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.dates import MONTHS_PER_GRAIN, utc_date


def collect_batch_starts(df: DataFrame, grain: str) -> list[date]:
    """Return the start dates of non-empty periods, oldest first. Only these dates are collected to the driver."""
    return sorted(
        start
        for (start,) in df.select(F.trunc(utc_date("fetched_at"), grain))
        .distinct()
        .collect()
    )


def filter_to_batch(df: DataFrame, start: date, grain: str) -> DataFrame:
    """Filter to one period, using a plain range predicate so that the scan can skip other periods' row groups."""
    end_year, end_month = divmod(
        start.year * 12 + start.month - 1 + MONTHS_PER_GRAIN[grain], 12
    )
    start_time = datetime(start.year, start.month, 1, tzinfo=UTC)
    end_time = datetime(end_year, end_month + 1, 1, tzinfo=UTC)
    return df.where(
        (F.col("fetched_at") >= start_time) & (F.col("fetched_at") < end_time)
    )
