"""Currency quote metrics. Prices are per unit, so a change in the quoted number of units isn't a price change."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.operators.points import (
    BASE_QUOTE,
    get_daily_base_quotes,
    get_latest_prices,
    lookup_source_id,
    filter_by_layout,
)
from statloom.sources.tables import read_table

VOLATILITY_RETURNS = 20


def quote_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each positive price with its rolling volatility and its ratios to the previous price and running peak.

    `volatility` is the sample standard deviation of the last 20 log returns, not annualised.
    """
    prices = _get_quote_prices(
        read_table(spark, input_dir, "rate_rows"),
        read_table(spark, input_dir, "source_catalog"),
    )
    date_window = Window.partitionBy("source_id").orderBy("point_date")
    rolling_window = date_window.rowsBetween(1 - VOLATILITY_RETURNS, Window.currentRow)
    price = F.col("price")
    has_full_window = F.row_number().over(date_window) > VOLATILITY_RETURNS
    return (
        prices.withColumn("price_ratio", price / F.lag(price).over(date_window))
        .withColumn("log_return", F.log("price_ratio"))
        .select(
            *prices.columns,
            "price_ratio",
            F.when(
                has_full_window, F.stddev_samp("log_return").over(rolling_window)
            ).alias("volatility"),
            (price / F.max(price).over(date_window)).alias("peak_ratio"),
        )
    )


def quote_cross_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each non-base quote's cross rate from the base quote as of its date; null before the first base quote."""
    rate_rows = read_table(spark, input_dir, "rate_rows")
    catalog = read_table(spark, input_dir, "source_catalog")
    non_base_sources = catalog.where(
        ~F.col("source_id").eqNullSafe(lookup_source_id(catalog, BASE_QUOTE))
    )
    base_quotes = get_daily_base_quotes(rate_rows, catalog).withColumnRenamed(
        "calendar_date", "point_date"
    )
    cross_rate = F.col("price") / F.col("base_price")
    return (
        _get_quote_prices(rate_rows, non_base_sources)
        .join(F.broadcast(base_quotes), "point_date", "left")
        .select(
            "source_id",
            "point_date",
            "price",
            "base_date",
            cross_rate.alias("cross_rate"),
        )
    )


def _get_quote_prices(rate_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest price per date for each quote source.

    Deduplicating before the join bounds the rows per source. Spark pushes the join down if the catalogue is small.
    """
    return filter_by_layout(
        get_latest_prices(rate_rows), catalog, "quote"
    ).withColumnRenamed("date_from", "point_date")
