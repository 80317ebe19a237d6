"""Time series from all staged CSV files, and the changes between consecutive reloads of a source."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE
from statloom.functions.numbers import parse_number, price_per_unit
from statloom.operators.long_groups import ordered_groups, lag_non_null
from statloom.operators.points import filter_by_layout
from statloom.sinks.parquet import write_report
from statloom.sinks.workspace import materialise, new_shared_folder
from statloom.sources.csv_files import FILE_READERS, explode_file_intervals
from statloom.sources.tables import read_table_repartitioned, read_table


def rate_csv_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build validity intervals for each staged rate file independently."""
    intervals = _build_intervals_with_report(
        spark, input_dir, output_dir, run_date, "rate"
    )
    return intervals.select("file_id", "source_id", "value", "date_from", "date_to")


def quote_csv_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build validity intervals for each staged quote file, with both the quoted and per-unit values."""
    intervals = _build_intervals_with_report(
        spark, input_dir, output_dir, run_date, "quote"
    )
    unit_value = price_per_unit(F.col("value"), F.col("units")).alias("unit_value")
    return intervals.select(
        "file_id", "source_id", "value", unit_value, "date_from", "date_to"
    )


def staged_file_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a change feed from full snapshots, listing the dates that each file adds, removes or changes.

    Each file is compared with its source's previous file that has any dates. Duplicate dates within a file
    keep the last record. Each file stays in a single row, so Spark shuffles files rather than points.
    """
    rates, quotes = (_parse_files(spark, input_dir, layout) for layout in FILE_READERS)
    deduplicated_points = F.filter(
        "points",
        lambda point, index: ~point["date_from"].eqNullSafe(
            F.get("points", index + 1)["date_from"]
        ),
    )
    values_by_date = F.map_from_entries(
        F.transform(deduplicated_points, _date_and_value)
    )
    non_empty_files = rates.unionByName(quotes).where(F.size("points") > 0)
    files = materialise(
        non_empty_files.select(
            "file_id", "source_id", "landed_at", values_by_date.alias("new")
        ),
        "file-contents",
    )

    by_source = ordered_groups(files, ["source_id"], ["landed_at", "file_id"])
    previous_files = files.select(
        F.col("file_id").alias("previous_file_id"), F.col("new").alias("old")
    )
    file_pairs = (
        by_source.with_columns(previous_file_id=lag_non_null(F.col("file_id")))
        .rows()
        .join(previous_files, "previous_file_id")
    )
    diff_by_date = F.explode(F.map_zip_with("old", "new", _diff_point)).alias(
        "point_date", "difference"
    )
    return (
        file_pairs.select("file_id", "source_id", "previous_file_id", diff_by_date)
        .select(
            "file_id", "point_date", "source_id", "previous_file_id", "difference.*"
        )
        .where(F.col("change").isNotNull())
    )


def _date_and_value(point: Column) -> Column:
    """Build a map entry, wrapping the value in a struct to distinguish an invalid number from a missing date."""
    return F.struct(
        point["date_from"], F.struct(parse_number(point["value_text"]).alias("value"))
    )


def _diff_point(_: Column, old: Column, new: Column) -> Column:
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["value"].eqNullSafe(new["value"]), "changed")
    )
    return F.struct(
        change_type.alias("change"),
        old["value"].alias("old_value"),
        new["value"].alias("new_value"),
    )


def _parse_files(spark: SparkSession, input_dir: str, layout: str) -> DataFrame:
    files = read_table_repartitioned(spark, input_dir, "staged_csv")
    return FILE_READERS[layout](
        filter_by_layout(files, read_table(spark, input_dir, "source_catalog"), layout)
    )


def _build_intervals_with_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_date: date,
    layout: str,
) -> DataFrame:
    """Parse each file once, write it to `files` with its status and skipped record count, and return the intervals."""
    files = write_report(
        _parse_files(spark, input_dir, layout),
        f"{output_dir or new_shared_folder(spark, f'{layout}-csv')}/files",
        files=F.count("*"),
        unusable_files=F.count_if(F.col("status") != "read"),
        skipped_records=F.sum("skipped_records"),
    )
    return explode_file_intervals(files, run_date)
