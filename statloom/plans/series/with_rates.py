"""Monthly observations joined with the base rate and base currency quotes.

Both lookups are reduced to one row per month (at most 2,400 rows) and then broadcast.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.operators.observations import (
    OBSERVATION_KEY,
    SERIES_KEY,
    current_observations,
    get_monthly_indices,
)
from statloom.operators.points import (
    BASE_QUOTE,
    BASE_RATE,
    get_latest_points,
    get_latest_prices,
    forward_fill_daily,
    aggregate_effective_by_month,
    filter_by_source_name,
)
from statloom.sources.tables import read_table

# A month-over-month index outside this range is treated as a data entry error.
PLAUSIBLE_INDEX_RANGE = (50, 200)
MIN_FIT_MONTHS = 24


def observations_with_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each observation with the base rate's daily mean and closing value for its month."""
    rates = aggregate_effective_by_month(
        get_latest_points(_read_base_rows(spark, input_dir, BASE_RATE))
    ).select(
        "month_start",
        F.col("mean_value").alias("mean_rate"),
        F.col("close_value").alias("close_rate"),
    )
    return (
        current_observations(read_table(spark, input_dir, "sdmx_series"))
        .join(F.broadcast(rates), "month_start", "left")
        .select(*OBSERVATION_KEY, "value", "mean_rate", "close_rate")
    )


def quote_pass_through(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a least-squares regression of each price index series on the base currency's monthly log return.

    The log return (`move`) compares the price effective on the first of the month with that a month earlier.
    """
    daily_prices = forward_fill_daily(
        get_latest_prices(_read_base_rows(spark, input_dir, BASE_QUOTE))
    )
    previous_price = F.lag("price").over(
        Window.partitionBy("source_id").orderBy("calendar_date")
    )
    log_returns = daily_prices.where(F.dayofmonth("calendar_date") == 1).select(
        F.col("calendar_date").alias("month_start"),
        F.log(F.col("price") / previous_price).alias("move"),
    )
    return (
        get_monthly_indices(read_table(spark, input_dir, "sdmx_series"))
        .where(F.col("value").between(*PLAUSIBLE_INDEX_RANGE))
        .join(F.broadcast(log_returns.dropna()), "month_start")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.regr_slope("value", "move").alias("slope"),
            F.regr_intercept("value", "move").alias("intercept"),
            (F.min("move") < F.max("move")).alias("varies"),
        )
        .where((F.col("months") >= MIN_FIT_MONTHS) & F.col("varies"))
        .drop("varies")
    )


def _read_base_rows(
    spark: SparkSession, input_dir: str, physical_name: str
) -> DataFrame:
    catalog = read_table(spark, input_dir, "source_catalog")
    return filter_by_source_name(
        read_table(spark, input_dir, "rate_rows"), catalog, physical_name
    )
