"""Convert change points into validity intervals.

A value is valid from its `date_from` until the next one, so `date_to` is exclusive and a duplicate date
produces an empty interval. The last interval ends at `open_end`, or has a null end if `open_end` is None.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_date_to(
    points: DataFrame,
    keys: Sequence[str],
    open_end: date | None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `date_to` to the rows of each series.

    Each series is sorted in a single task, so its size must be bounded: one row per date, or the rows of a single
    document. Use `statloom.operators.long_groups` for series of arbitrary length.
    """
    next_date = F.lead("date_from").over(
        Window.partitionBy(*keys).orderBy("date_from", *tie_break)
    )
    return points.withColumn("date_to", F.coalesce(next_date, F.lit(open_end)))


def to_intervals(points: Column, open_end: date | None) -> Column:
    """Add `date_to` to each struct in an array of change points that is already sorted by `date_from`."""
    next_dates = F.slice(points["date_from"], 2, F.size(points))
    return F.zip_with(
        points,
        next_dates,
        lambda point, end: point.withField("date_to", F.coalesce(end, F.lit(open_end))),
    )
