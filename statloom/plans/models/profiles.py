"""Seasonal profiles of monthly series, computed with medians for robustness to outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.lists import median_of_sorted
from statloom.operators.parsing import with_columns_evaluated_once

# Monthly deviations from the series median are clipped to plus or minus this many index points.
PROFILE_LIMIT = 5.0


def with_profile(series: DataFrame, history_col: str) -> DataFrame:
    """Compute each series' seasonal profile from `history_col`, an array of (`month_no`, `value`) structs.

    Adds the overall `median`, `month_sizes` (observation counts from January to December) and `profile`: each
    month's median minus the overall median, clipped, and null for a month without observations.
    """
    sorted_points = F.expr(
        f"sort_array(transform({history_col}, point -> struct(point.value, point.month_no % 12 AS month)))"
    )
    grouped = with_columns_evaluated_once(
        with_columns_evaluated_once(series, by_value=sorted_points),
        median=median_of_sorted(F.col("by_value.value")),
        per_month=F.expr(
            "transform(sequence(0, 11), month -> filter(by_value, point -> point.month = month).value)"
        ),
    )
    profiles = with_columns_evaluated_once(
        grouped,
        month_sizes=F.transform("per_month", F.size),
        profile=F.transform("per_month", _clipped_deviation),
    )
    return profiles.drop("by_value", "per_month")


def _clipped_deviation(sorted_values: Column) -> Column:
    deviation = median_of_sorted(sorted_values) - F.col("median")
    clipped = F.least(
        F.greatest(deviation, F.lit(-PROFILE_LIMIT)), F.lit(PROFILE_LIMIT)
    )
    return F.when(F.size(sorted_values) > 0, clipped)
