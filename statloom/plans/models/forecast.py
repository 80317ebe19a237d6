"""Forecast month-on-month price indices and evaluate on held-out months.

The forecast is the series median plus the seasonal effect of the calendar month. With only a few years of
history the per-series effect is noisy, so it is shrunk towards the effect for the same goods across the
dataset's regions. The model uses only medians and means, so Spark fits it without iterating.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import month_from_index
from statloom.operators.joins import skew_safe_join
from statloom.operators.observations import (
    SERIES_KEY,
    get_monthly_indices,
    collect_series_histories,
)
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.plans.models.profiles import with_profile
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.tables import read_table

FORECAST_FROM = date(2024, 1, 1)
HORIZON_MONTHS = 6
MIN_TRAINING_MONTHS = 24
# Shrinkage strength: the peer group's effect has the weight of this many of the series' own observations.
PEER_WEIGHT = 6

_PEER_KEY = ["dataset_id", "goods_code", "month_no"]


def index_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forecast_from: date = FORECAST_FROM,
) -> DataFrame:
    """Forecast six months from `forecast_from`, training only on the months before it.

    The `forecasts` output holds each forecast, the `actual` value and the `baseline` (the training median).
    `report` holds the median absolute error of the forecast and the baseline over months with an actual value.
    """
    output_dir = output_dir or new_shared_folder(spark, "index-forecast")
    indices = get_monthly_indices(read_table(spark, input_dir, "sdmx_series"))
    effects = overwrite(
        _compute_seasonal_effects(indices, forecast_from), f"{output_dir}/effects"
    )

    own_effect = F.col("own_effect")
    years = F.col("years")
    # Decimal sums are independent of row order, which keeps the forecasts deterministic.
    weighted_sum = F.sum((own_effect * years).cast("decimal(18, 9)")).cast("double")
    peer_effects = effects.groupBy(*_PEER_KEY).agg(
        F.try_divide(weighted_sum, F.sum(years)).alias("peer_effect")
    )
    shrunk_effect = (years * own_effect + PEER_WEIGHT * F.col("peer_effect")) / (
        years + PEER_WEIGHT
    )
    forecasts = overwrite(
        skew_safe_join(effects, peer_effects, _PEER_KEY)
        .fillna(0.0, ["own_effect", "peer_effect"])
        .select(
            *SERIES_KEY,
            month_from_index(F.col("month_no")).alias("month_start"),
            (F.col("baseline") + shrunk_effect).alias("forecast"),
            "actual",
            "baseline",
        ),
        f"{output_dir}/forecasts",
    )
    metrics = forecasts.agg(
        F.count("actual").alias("held_out"),
        _median_absolute_error("forecast").alias("forecast_error"),
        _median_absolute_error("baseline").alias("baseline_error"),
    )
    write_report(
        metrics,
        f"{output_dir}/report",
        **{name: F.max(name) for name in metrics.columns},
    )
    return forecasts


def _compute_seasonal_effects(indices: DataFrame, forecast_from: date) -> DataFrame:
    """Return the training median, seasonal effect and number of years observed per series and forecast month."""
    first_forecast_month = forecast_from.year * 12 + forecast_from.month - 1
    split_histories = with_columns_evaluated_once(
        collect_series_histories(indices, MIN_TRAINING_MONTHS),
        training=F.filter(
            "history", lambda point: point["month_no"] < first_forecast_month
        ),
        held_out=F.map_from_entries(
            F.filter("history", lambda point: point["month_no"] >= first_forecast_month)
        ),
    )
    profiles = with_profile(
        split_histories.where(F.size("training") >= MIN_TRAINING_MONTHS), "training"
    )
    month_no = F.col("month_no")
    return profiles.withColumn(
        "month_no",
        F.explode(
            F.lit(
                list(range(first_forecast_month, first_forecast_month + HORIZON_MONTHS))
            )
        ),
    ).select(
        *SERIES_KEY,
        month_no,
        F.col("median").alias("baseline"),
        F.get("profile", month_no % 12).alias("own_effect"),
        F.get("month_sizes", month_no % 12).alias("years"),
        F.try_element_at("held_out", month_no).alias("actual"),
    )


def _median_absolute_error(prediction_col: str) -> Column:
    return F.percentile_approx(F.abs(F.col(prediction_col) - F.col("actual")), 0.5)
