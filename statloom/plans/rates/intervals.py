"""Build validity intervals for runs of equal values and for a single unbounded series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE
from statloom.operators.intervals import with_date_to
from statloom.operators.long_groups import with_next_value
from statloom.operators.points import POINT_KEY, get_latest_points
from statloom.sources.tables import read_table


def rate_change_points(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Collapse each run of equal daily values into one interval, with the run length in `points`."""
    date_window = Window.partitionBy("source_id").orderBy("date_from")
    series_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = get_latest_points(read_table(spark, input_dir, "rate_rows")).withColumns(
        {
            "previous_value": F.lag("value").over(date_window),
            "point_no": F.row_number().over(date_window),
            "past_last_no": F.count("*").over(series_window) + 1,
        }
    )
    change_points = numbered.where(~F.col("value").eqNullSafe(F.col("previous_value")))
    run_length = F.coalesce(
        F.lead("point_no").over(date_window), "past_last_no"
    ) - F.col("point_no")
    return with_date_to(change_points, ["source_id"], run_date).select(
        *POINT_KEY, "date_to", "value", "previous_value", run_length.alias("points")
    )


def single_series_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treat all events as one series of change points, each valid until the next; the last is open-ended.

    When events share a timestamp, all but the last get empty intervals. File path hash and row index break
    ties between exact duplicates, so even heavily duplicated rows are spread across many tasks.
    """
    events = read_table(spark, input_dir, "events").select(
        "ts",
        "event_id",
        "value",
        F.xxhash64("_metadata.file_path").alias("file"),
        "_metadata.row_index",
    )
    intervals = with_next_value(
        events.where(F.col("ts").isNotNull()), [], events.columns, "valid_to"
    )
    return intervals.select(
        "event_id", "value", F.col("ts").alias("valid_from"), "valid_to"
    )
