"""Detect and interpolate missing months within a series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.observations import (
    OBSERVATION_KEY,
    SERIES_KEY,
    series_month_window,
    current_observations,
    parse_obs_entries,
    with_month_no,
)
from statloom.sources.tables import read_table


def series_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ranges of missing months between valid observations, so they can be refetched."""
    observed_months = (
        parse_obs_entries(read_table(spark, input_dir, "sdmx_series"))
        .select(*OBSERVATION_KEY)
        .distinct()
    )
    gap_length = F.col("months")
    return (
        with_month_no(observed_months)
        .withColumn(
            "months",
            F.lead("month_no").over(series_month_window()) - F.col("month_no") - 1,
        )
        .where(gap_length > 0)
        .select(
            *SERIES_KEY,
            F.add_months("month_start", 1).alias("date_from"),
            F.last_day(F.add_months("month_start", gap_length)).alias("date_to"),
            gap_length,
        )
    )


def gap_interpolation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every month in each series' range, with missing ones linearly interpolated and flagged as `filled`.

    Each observation is exploded into the months up to the next one, which avoids joining a calendar table.
    """
    value = F.col("value")
    step = F.col("step")
    distance = F.col("distance")
    spans = with_month_no(
        current_observations(read_table(spark, input_dir, "sdmx_series"))
    ).withColumns(
        {
            "distance": F.coalesce(
                F.lead("month_no").over(series_month_window()) - F.col("month_no"),
                F.lit(1),
            ),
            "next_value": F.lead(value).over(series_month_window()),
        }
    )
    interpolated = value + (F.col("next_value") - value) * step / distance
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), distance - 1))
    ).select(
        *SERIES_KEY,
        F.add_months("month_start", step).alias("month_start"),
        F.when(step > 0, interpolated).otherwise(value).alias("value"),
        (step > 0).alias("filled"),
    )
