"""Archive monitoring: cardinality estimates, value distributions and outlier detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import month_from_index
from statloom.functions.lists import median_of_sorted
from statloom.operators.observations import (
    OBSERVATION_KEY,
    SERIES_KEY,
    current_observations,
    collect_series_histories,
    parse_obs_entries,
)
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sources.tables import read_table

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_TO_Z = 0.6745
OUTLIER_SCORE = 3.5
MIN_OUTLIER_MONTHS = 12

# 2^14 registers give a standard error of about 0.8% in 8 KB per sketch.
SKETCH_BITS = 14
# The quantile rank error is at most 1/2000 of a group's size.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def series_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return observations far from their series' median, such as values with a misplaced decimal separator.

    Distance is measured in median absolute deviations (`mad`), a statistic that is robust to outliers.
    """
    median = F.col("median_value")
    observations = current_observations(read_table(spark, input_dir, "sdmx_series"))
    series = collect_series_histories(observations, MIN_OUTLIER_MONTHS).withColumn(
        "values", F.sort_array("history.value")
    )
    series_with_median = with_columns_evaluated_once(
        series, median_value=median_of_sorted(F.col("values"))
    )
    deviations = F.sort_array(
        F.transform("values", lambda value: F.abs(value - median))
    )
    return (
        with_columns_evaluated_once(series_with_median, deviations=deviations)
        .withColumn("mad", median_of_sorted(F.col("deviations")))
        .select(*SERIES_KEY, F.inline("history"), median, "mad")
        .where(MAD_TO_Z * F.abs(F.col("value") - median) > OUTLIER_SCORE * F.col("mad"))
        .select(
            *SERIES_KEY,
            month_from_index(F.col("month_no")).alias("month_start"),
            "value",
            median,
            "mad",
        )
    )


def approx_series_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct series and series-month counts per region, per year and overall.

    HyperLogLog sketches ignore duplicates, so the archive is scanned once and only sketches are shuffled.
    """
    scopes = {
        "region": F.col("region_code"),
        "year": F.year("month_start").cast("string"),
        "all": F.lit(""),
    }
    groups = [
        F.struct(F.lit(scope).alias("scope"), member.alias("member"))
        for scope, member in scopes.items()
    ]
    hashed = with_columns_evaluated_once(
        parse_obs_entries(read_table(spark, input_dir, "sdmx_series")),
        series=F.xxhash64(*SERIES_KEY),
        series_month=F.xxhash64(*OBSERVATION_KEY),
    )
    return (
        hashed.select(
            "series", "series_month", "month_start", F.inline(F.array(*groups))
        )
        .groupBy("scope", "member")
        .agg(
            _approx_distinct_count("series").alias("series_count"),
            _approx_distinct_count("series_month").alias("series_months"),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
        )
    )


def approx_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate value quantiles per type and month across all datasets, using mergeable quantile sketches."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    return (
        current_observations(read_table(spark, input_dir, "sdmx_series"))
        .groupBy("type_code", "month_start")
        .agg(F.count("*").alias("observations"), *quantiles)
    )


def _approx_distinct_count(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))
