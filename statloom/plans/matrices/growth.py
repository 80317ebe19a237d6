"""Growth, shares, currency conversion and inflation adjustment for regional amounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.dates import month_index
from statloom.operators.joins import skew_safe_join
from statloom.operators.long_groups import (
    group_sum,
    ordered_groups,
    lag_non_null,
    row_number,
)
from statloom.operators.matrix import CELL_KEY, REGION_SERIES_KEY, current_cells
from statloom.operators.medians import compute_exact_medians
from statloom.operators.observations import get_monthly_indices
from statloom.operators.points import get_daily_base_quotes
from statloom.sources.tables import read_table_repartitioned, read_table

# Day numbers reserve this many slots per month, so that the same day of an earlier month is at a fixed
# offset and the slots just before it can't fall into another month.
_DAY_SLOTS_PER_MONTH = 64
_MAX_MONTH_LENGTH_DIFF = 3


def matrix_growth_and_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each cell's month-on-month and year-on-year ratios, and its share and rank within its source and date."""
    value = F.col("value")
    cells = current_cells(
        read_table_repartitioned(spark, input_dir, "sheet_rows")
    ).drop("sheet_id")
    # Labels are free text, so the number of cells per date is unbounded.
    by_value = ordered_groups(
        cells, ["source_id", "cell_date"], ["value", "region"], descending=True
    )
    tie_start_rank = F.when(~value.eqNullSafe(F.col("value_above")), F.col("place"))
    ranked_cells = (
        by_value.with_columns(
            place=row_number(), value_above=lag_non_null(value), total=group_sum(value)
        )
        .with_columns(tie_place=lag_non_null(tie_start_rank))
        .rows()
    )
    return _with_day_no(ranked_cells).select(
        *CELL_KEY,
        value,
        F.try_divide(value, _lag_by_months(1)).alias("month_ratio"),
        F.try_divide(value, _lag_by_months(12)).alias("year_ratio"),
        F.try_divide(value, "total").alias("share"),
        F.coalesce(tie_start_rank, "tie_place").cast("int").alias("value_rank"),
    )


def matrix_currency_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each cell to the base currency using the quote as of its date. Dates before the first quote give null."""
    base_quotes = get_daily_base_quotes(
        read_table(spark, input_dir, "rate_rows"),
        read_table(spark, input_dir, "source_catalog"),
    )
    cells = current_cells(read_table_repartitioned(spark, input_dir, "sheet_rows"))
    return cells.join(
        F.broadcast(base_quotes), F.col("cell_date") == F.col("calendar_date"), "left"
    ).select(
        *CELL_KEY,
        "value",
        F.col("base_date").alias("quote_date"),
        (F.col("value") / F.col("base_price")).alias("converted"),
    )


def matrix_real_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each amount's growth over a calendar month, deflated by its region's price index for that month.

    `price_index` is the exact median of the region's month-on-month indices over all datasets. It is null
    if the label isn't an official region name or the region has no index for the month.
    """
    cells = current_cells(read_table(spark, input_dir, "sheet_rows"))
    nominal_growth = (
        _with_day_no(cells.where(F.dayofmonth("cell_date") == 1))
        .withColumn("earlier", _lag_by_months(1))
        .where(F.col("earlier") > 0)
        .select(
            *CELL_KEY,
            (F.col("value") / F.col("earlier")).alias("nominal_ratio"),
            F.add_months("cell_date", -1).alias("month_start"),
        )
    )
    region_codes = (
        read_table(spark, input_dir, "dimension_members")
        .where(F.col("dim_role") == "region")
        .groupBy(F.col("member_name").alias("region"))
        .agg(F.min("code").alias("region_code"))
    )
    monthly_indices = get_monthly_indices(
        read_table(spark, input_dir, "sdmx_series")
    ).where(F.col("value") > 0)
    region_month_key = ["region_code", "month_start"]
    price_indices = compute_exact_medians(
        monthly_indices, region_month_key, "value"
    ).withColumnRenamed("value", "price_index")
    real_ratio = 100 * F.col("nominal_ratio") / F.col("price_index")
    return skew_safe_join(
        skew_safe_join(nominal_growth, region_codes, ["region"]),
        price_indices,
        region_month_key,
    ).select(
        *CELL_KEY,
        "nominal_ratio",
        "region_code",
        "price_index",
        real_ratio.alias("real_ratio"),
    )


def _with_day_no(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "day_no",
        month_index("cell_date") * _DAY_SLOTS_PER_MONTH + F.dayofmonth("cell_date"),
    )


def _lag_by_months(months: int) -> Column:
    """Return the series value on the same day `months` earlier, clamped to the last day of that month."""
    series_window = Window.partitionBy(*REGION_SERIES_KEY).orderBy("day_no")
    offset = -months * _DAY_SLOTS_PER_MONTH
    month_end_value = F.when(
        F.col("cell_date") == F.last_day("cell_date"), F.col("value")
    )
    return F.coalesce(
        F.max("value").over(series_window.rangeBetween(offset, offset)),
        F.max(month_end_value).over(
            series_window.rangeBetween(offset - _MAX_MONTH_LENGTH_DIFF, offset)
        ),
    )
