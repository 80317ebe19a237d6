"""Monthly series transformations: chain-linking, year-over-year indices and seasonal adjustment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.operators.observations import (
    LEVEL_TYPES,
    MONTHLY_INDEX_TYPE,
    OBSERVATION_KEY,
    SERIES_KEY,
    YEARLY_INDEX_TYPE,
    series_month_window,
    current_observations,
    get_monthly_indices,
    with_month_no,
)
from statloom.sources.tables import read_table


def chained_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Chain-link month-over-month indices into a fixed-base index, with `base_month` = 100.

    A missing or non-positive month breaks the chain, and the next consecutive run starts from a new base.
    """
    value = F.col("value")
    indices = get_monthly_indices(read_table(spark, input_dir, "sdmx_series")).where(
        value > 0
    )
    runs = with_month_no(indices).withColumn(
        "run", F.col("month_no") - F.row_number().over(series_month_window())
    )
    cumulative_window = Window.partitionBy(*SERIES_KEY, "run").orderBy("month_no")
    return runs.select(
        *OBSERVATION_KEY,
        value,
        F.add_months(F.min("month_start").over(cumulative_window), -1).alias(
            "base_month"
        ),
        (100 * F.product(value / 100).over(cumulative_window)).alias("chained"),
    )


def year_over_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Express each observation as a percentage of the same month a year earlier.

    Monthly indices are compounded over twelve months, levels are divided by the prior-year value, and
    yearly indices pass through unchanged. Observations without the required history are dropped.
    """
    value = F.col("value")
    type_code = F.col("type_code")
    positive = F.when(value > 0, value)
    window_12m = series_month_window().rangeBetween(-11, 0)
    compounded = F.when(
        F.count(positive).over(window_12m) == 12,
        100 * F.product(positive / 100).over(window_12m),
    )
    yearly_index = (
        F.when(type_code == MONTHLY_INDEX_TYPE, compounded)
        .when(type_code == YEARLY_INDEX_TYPE, value)
        .when(
            type_code.isin(*LEVEL_TYPES),
            100
            * value
            / F.max(positive).over(series_month_window().rangeBetween(-12, -12)),
        )
    )
    observations = with_month_no(
        current_observations(read_table(spark, input_dir, "sdmx_series"))
    )
    yearly_indices = observations.select(
        *OBSERVATION_KEY, value, yearly_index.alias("yearly_index")
    )
    return yearly_indices.where(F.col("yearly_index").isNotNull())


def seasonal_adjustment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Divide positive observations by the seasonal factor for their calendar month.

    Each factor is the mean ratio of that month to a centred 12-month moving average, normalised so that a
    series' twelve factors average 1. Series missing any of the twelve factors are dropped.
    """
    value = F.col("value")
    positive_observations = current_observations(
        read_table(spark, input_dir, "sdmx_series")
    ).where(value > 0)
    month_of_year = F.col("month_no") % 12

    def sum_12_months(start_offset: int) -> Column:
        return F.sum(value).over(
            series_month_window().rangeBetween(start_offset, start_offset + 11)
        )

    has_full_window = F.count("*").over(series_month_window().rangeBetween(-6, 6)) == 13
    series_window = series_month_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    raw_factors = [
        F.avg(F.when(month_of_year == month, F.col("ratio"))).over(series_window)
        for month in range(12)
    ]
    mean_factor = sum(F.get("raw_factors", month) for month in range(12)) / 12
    return (
        with_month_no(positive_observations)
        .withColumn(
            "trend",
            F.when(has_full_window, (sum_12_months(-6) + sum_12_months(-5)) / 24),
        )
        .withColumn("ratio", value / F.col("trend"))
        .withColumn("raw_factors", F.array(*raw_factors))
        .withColumn("factor", F.get("raw_factors", month_of_year) / mean_factor)
        .where(F.col("factor").isNotNull())
        .select(
            *OBSERVATION_KEY,
            value,
            "trend",
            "factor",
            (value / F.col("factor")).alias("adjusted"),
        )
    )
