"""Quarterly and yearly views of monthly series, in long and wide format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import MONTHS_PER_GRAIN
from statloom.operators.observations import (
    SERIES_KEY,
    current_observations,
    repartition_by_series,
)
from statloom.sinks.csv import CSV_OPTIONS, overwrite_csv
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.tables import read_table

ROLLUP_GRAINS = ("quarter", "year")


def period_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each series by calendar quarter and year. `complete` flags periods with no missing months."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("month_start", grain).alias("date_from"),
            F.lit(MONTHS_PER_GRAIN[grain]).alias("length"),
        )
        for grain in ROLLUP_GRAINS
    ]
    return (
        repartition_by_series(
            current_observations(read_table(spark, input_dir, "sdmx_series"))
        )
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*SERIES_KEY, "grain", "date_from", "length")
        .agg(
            F.date_sub(F.add_months("date_from", F.col("length")), 1).alias("date_to"),
            F.count("*").cast("int").alias("months"),
            (F.count("*") == F.col("length")).alias("complete"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max_by("value", "month_start").alias("close_value"),
        )
        .drop("length")
    )


def year_month_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot to one row per series and year with columns `m01` to `m12`, export as CSV and read it back."""
    month = F.month("month_start")
    pivoted = (
        repartition_by_series(
            current_observations(read_table(spark, input_dir, "sdmx_series"))
        )
        .groupBy(*SERIES_KEY, F.year("month_start").alias("year_no"))
        .agg(
            *(
                F.max(F.when(month == number, F.col("value"))).alias(f"m{number:02d}")
                for number in range(1, 13)
            )
        )
    )
    export_dir = f"{output_dir or new_shared_folder(spark, 'year-month-matrix')}/export"
    overwrite_csv(pivoted, export_dir)
    # The CSV reader turns empty codes into nulls. Valid series never have null codes, so filling them is safe.
    return spark.read.csv(
        export_dir, pivoted.schema, multiLine=True, lineSep="\n", **CSV_OPTIONS
    ).fillna("")
