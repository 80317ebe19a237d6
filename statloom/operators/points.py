"""Data points of national rate and quote series: one value per source and date.

Dates can be redelivered and corrected, so rows are deduplicated to the latest landed. A source then has
at most one row per calendar day, which makes per-source windows safe regardless of input skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.dates import MAX_DATE, month_sequence, parse_date
from statloom.functions.numbers import parse_number, price_per_unit
from statloom.operators.intervals import with_date_to
from statloom.operators.latest import keep_latest
from statloom.operators.parsing import with_columns_evaluated_once

POINT_KEY = ["source_id", "date_from"]
LANDING_ORDER = ["landed_at", "row_id"]

# Staging names of the benchmark sources that other series are compared against.
BASE_RATE = "base_rate"
BASE_QUOTE = "base_quote"


def get_valid_rate_rows(rate_rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse archived rows and keep those with a valid `date_from` and `value`, including duplicates."""
    parsed = with_columns_evaluated_once(
        rate_rows,
        date_from=parse_date(F.col("date_text")),
        value=parse_number(F.col("value_text")),
    )
    valid = parsed.where("date_from IS NOT NULL AND value IS NOT NULL")
    return valid.select(*POINT_KEY, "value", *LANDING_ORDER, *extra_cols)


def get_latest_points(rate_rows: DataFrame) -> DataFrame:
    """Return the most recently landed valid `value` per `source_id` and `date_from`. Units are ignored."""
    return keep_latest(get_valid_rate_rows(rate_rows), POINT_KEY, LANDING_ORDER).select(
        *POINT_KEY, "value"
    )


def get_latest_prices(rate_rows: DataFrame) -> DataFrame:
    """Return the most recently landed unit `price` per `source_id` and `date_from`, if it is positive."""
    latest = keep_latest(
        get_valid_rate_rows(rate_rows, "units_text"), POINT_KEY, LANDING_ORDER
    )
    prices = with_columns_evaluated_once(
        latest, price=price_per_unit(F.col("value"), parse_number(F.col("units_text")))
    )
    return prices.where(F.col("price") > 0).select(*POINT_KEY, "price")


def filter_by_layout(df: DataFrame, catalog: DataFrame, layout: str) -> DataFrame:
    """Keep rows whose source has the given layout in the catalog."""
    return df.join(catalog.where(F.col("layout") == layout), "source_id", "left_semi")


def lookup_source_id(catalog: DataFrame, physical_name: str) -> Column:
    """Return a scalar subquery for the smallest source ID with this staging name, or null if none matches."""
    return (
        catalog.where(F.col("physical_name") == physical_name)
        .agg(F.min("source_id"))
        .scalar()
    )


def filter_by_source_name(
    df: DataFrame, catalog: DataFrame, physical_name: str
) -> DataFrame:
    """Keep rows of the single source resolved from this staging name. The ID filter is pushed down to the scan."""
    return df.where(F.col("source_id") == lookup_source_id(catalog, physical_name))


def forward_fill_daily(points: DataFrame, end: date = MAX_DATE) -> DataFrame:
    """Forward-fill each source's points to one row per `calendar_date` before `end`.

    This turns an as-of join into an equi-join on the date. For one source the result has at most 73,049
    rows, so it can be broadcast to avoid shuffling the other side.
    """
    day_offsets = F.sequence(F.lit(0), F.datediff("date_to", "date_from") - 1)
    daily = _build_intervals_until(points, end).select(
        *points.columns, F.explode(day_offsets).alias("age_days")
    )
    return daily.withColumn("calendar_date", F.date_add("date_from", F.col("age_days")))


def aggregate_effective_by_month(points: DataFrame, end: date = MAX_DATE) -> DataFrame:
    """Aggregate the values in effect on the days before `end` by source and `month_start`.

    Intervals are split at month boundaries and weighted by duration, which avoids exploding to daily rows.
    """
    month_start = F.col("month_start")
    value = F.col("value")
    days = F.col("days")
    monthly_intervals = _build_intervals_until(points, end).withColumn(
        "month_start",
        F.explode(month_sequence(F.col("date_from"), F.date_sub("date_to", 1))),
    )
    overlap_days = F.datediff(
        F.least("date_to", F.add_months(month_start, 1)),
        F.greatest("date_from", month_start),
    )
    return (
        monthly_intervals.withColumn("days", overlap_days)
        .groupBy("source_id", "month_start")
        .agg(
            F.sum(days).cast("int").alias("covered_days"),
            (F.sum(value * days) / F.sum(days)).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max_by(value, "date_from").alias("close_value"),
            F.count_if(F.col("date_from") >= month_start).alias("points"),
        )
    )


def get_daily_base_quotes(rate_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the effective `base_price` and its `base_date` for each `calendar_date` (at most 73,049 rows)."""
    prices = get_latest_prices(filter_by_source_name(rate_rows, catalog, BASE_QUOTE))
    return forward_fill_daily(prices).select(
        "calendar_date",
        F.col("date_from").alias("base_date"),
        F.col("price").alias("base_price"),
    )


def _build_intervals_until(points: DataFrame, end: date) -> DataFrame:
    return with_date_to(points.where(F.col("date_from") < end), ["source_id"], end)
