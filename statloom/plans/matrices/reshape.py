"""Reshape archived region-by-date sheets into long format and dense grids."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE
from statloom.operators.joins import skew_safe_join
from statloom.operators.matrix import (
    CELL_KEY,
    REGION_SERIES_KEY,
    get_archived_headers,
    collect_cells_by_region,
    current_cells,
    build_regional_intervals,
)
from statloom.sinks.workspace import materialise
from statloom.sources.tables import read_table_repartitioned, read_table


def matrix_unpivot(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Unpivot each edition into one validity interval per region row and date column, excluding roll-up rows."""
    sheet_rows = read_table(spark, input_dir, "sheet_rows").drop("landed_at")
    return build_regional_intervals(
        sheet_rows, get_archived_headers(sheet_rows), run_date
    ).select(
        "sheet_id",
        "row_no",
        "col_pos",
        "source_id",
        "region",
        "value",
        "date_from",
        "date_to",
    )


def dense_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every region and date combination for each source; `value` is null where no edition has one.

    The arrays of cells per region and dates per source are bounded by the number of calendar days. Each region's
    row is joined to its source's date array and padded before exploding, so the full grid is never shuffled.
    """
    cell = F.struct("cell_date", "value", "sheet_id")
    cells = current_cells(read_table_repartitioned(spark, input_dir, "sheet_rows"))
    region_series = materialise(collect_cells_by_region(cells, cell), "matrix-lines")
    source_dates = (
        region_series.select(
            "source_id", F.explode("cells.cell_date").alias("cell_date")
        )
        .distinct()
        .groupBy("source_id")
        .agg(F.collect_list("cell_date").alias("dates"))
    )
    missing_cells = F.transform(
        F.array_except("dates", "cells.cell_date"),
        lambda day: F.struct(
            day.alias("cell_date"),
            F.lit(None).alias("value"),
            F.lit(None).alias("sheet_id"),
        ),
    )
    grid = skew_safe_join(region_series, source_dates, ["source_id"], "inner").select(
        *REGION_SERIES_KEY, F.inline(F.concat("cells", missing_cells))
    )
    return grid.select(*CELL_KEY, "value", "sheet_id")
