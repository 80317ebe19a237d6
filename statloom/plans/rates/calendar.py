"""Resample irregular series to a regular calendar. Values are forward-filled with no staleness limit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE
from statloom.functions.dates import month_index
from statloom.operators.intervals import with_date_to
from statloom.operators.matrix import REGION_SERIES_KEY, current_cells
from statloom.operators.points import (
    get_latest_points,
    forward_fill_daily,
    aggregate_effective_by_month,
)
from statloom.sources.tables import read_table_repartitioned, read_table


def rate_daily_fill(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forward-fill each source daily from its first point to the day before `run_date`, with each value's age."""
    daily_values = forward_fill_daily(
        get_latest_points(read_table(spark, input_dir, "rate_rows")), run_date
    )
    return daily_values.select("source_id", "calendar_date", "value", "age_days")


def rate_monthly_summary(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate each source by month up to `run_date`, weighting each value by the days it was in effect."""
    return aggregate_effective_by_month(
        get_latest_points(read_table(spark, input_dir, "rate_rows")), run_date
    )


def panel_snapshot(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the value of every national and regional series as of each quarter end before `run_date`.

    Each interval is exploded into the quarter ends it covers, which avoids a range join.
    """
    national = get_latest_points(read_table(spark, input_dir, "rate_rows")).withColumns(
        {"origin": F.lit("rate"), "region": F.lit("")}
    )
    regional = current_cells(
        read_table_repartitioned(spark, input_dir, "sheet_rows")
    ).select(
        F.lit("matrix").alias("origin"),
        *REGION_SERIES_KEY,
        F.col("cell_date").alias("date_from"),
        "value"
    )
    series_key = ["origin", *REGION_SERIES_KEY]
    intervals = with_date_to(
        national.unionByName(regional).where(F.col("date_from") < run_date),
        series_key,
        run_date,
    )
    num_quarter_ends = (
        F.floor(month_index("date_to") / 3) - F.floor(month_index("date_from") / 3)
    ).cast("int")
    snapshots = intervals.where(num_quarter_ends > 0).withColumn(
        "nth", F.explode(F.sequence(F.lit(1), num_quarter_ends))
    )
    snapshot_date = F.date_sub(
        F.add_months(F.trunc("date_from", "quarter"), F.col("nth") * 3), 1
    )
    return snapshots.select(
        *series_key, snapshot_date.alias("snapshot_date"), "date_from", "value"
    )
