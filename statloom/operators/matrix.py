"""Operators for region-by-date sheets: row 1 is a title, row 2 holds the dates, later rows a label and its values.

Each value is looked up within its own row by header position, so results do not depend on column order
or on Spark's row order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.dates import parse_date
from statloom.functions.numbers import parse_number
from statloom.functions.regions import is_region
from statloom.operators.intervals import to_intervals
from statloom.operators.joins import skew_safe_join
from statloom.operators.latest import deduplicate_by_key, keep_latest
from statloom.operators.parsing import with_columns_evaluated_once

HEADER_ROW = 2
SHEET_ROW_KEY = ["sheet_id", "row_no"]
REGION_SERIES_KEY = ["source_id", "region"]
CELL_KEY = [*REGION_SERIES_KEY, "cell_date"]


def unpivot(
    df: DataFrame, headers: DataFrame, sheet_key: str, open_end: date | None = None
) -> DataFrame:
    """Unpivot `cells` into one row per date column, with `col_pos`, `date_from`, `date_to` and `cell`.

    `headers` has one row per sheet. Its `dates` align with `cells` and are null for columns without a date;
    its other columns are passed through. Each date column is valid until the next in (date, position) order,
    and the last until `open_end`. The join runs before the explode and splits very large sheets across tasks.
    """
    columns = F.transform(
        "dates",
        lambda day, index: F.struct(
            day.alias("date_from"), (index + 1).alias("col_pos")
        ),
    )
    valid_columns = F.filter(columns, lambda column: column["date_from"].isNotNull())
    sheet_dates = with_columns_evaluated_once(
        headers, dated=F.sort_array(valid_columns)
    )
    intervals = sheet_dates.withColumn(
        "date_columns", to_intervals(F.col("dated"), open_end)
    ).drop("dates", "dated")
    return (
        skew_safe_join(df, intervals, [sheet_key], "inner")
        .select("*", F.inline("date_columns"))
        .withColumn("cell", F.try_element_at("cells", F.col("col_pos")))
        .drop("cells", "date_columns")
    )


def get_archived_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return the parsed `dates` of each archived sheet that has a header row."""
    headers = deduplicate_by_key(
        sheet_rows.where(F.col("row_no") == HEADER_ROW), ["sheet_id"]
    )
    return headers.select("sheet_id", F.transform("cells", parse_date).alias("dates"))


def filter_data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the labelled rows below the header, including duplicates."""
    return sheet_rows.where(
        (F.col("row_no") > HEADER_ROW) & F.col("row_label").isNotNull()
    )


def filter_region_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the data rows excluding roll-ups, with `row_label` renamed to `region`."""
    return (
        filter_data_rows(sheet_rows)
        .where(is_region(F.col("row_label")))
        .withColumnRenamed("row_label", "region")
    )


def build_regional_intervals(
    sheet_rows: DataFrame, headers: DataFrame, open_end: date
) -> DataFrame:
    """Deduplicate and unpivot archived region rows. `value` is null for blank, invalid or missing cells."""
    cells = unpivot(
        deduplicate_by_key(filter_region_rows(sheet_rows), SHEET_ROW_KEY),
        headers,
        "sheet_id",
        open_end,
    )
    return cells.withColumn("value", parse_number(F.col("cell"))).drop("cell")


def current_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return the latest valid `value` and its `sheet_id` per source, region and `cell_date`.

    Sheet versions overlap, and a blank in a newer version does not overwrite an older value.
    """
    cells = unpivot(
        filter_region_rows(sheet_rows), get_archived_headers(sheet_rows), "sheet_id"
    )
    version_order = ["landed_at", "sheet_id", "row_no", "col_pos"]
    valid_cells = (
        with_columns_evaluated_once(cells, value=parse_number(F.col("cell")))
        .where(F.col("value").isNotNull())
        .select(
            *REGION_SERIES_KEY,
            F.col("date_from").alias("cell_date"),
            "value",
            *version_order
        )
    )
    return keep_latest(valid_cells, CELL_KEY, version_order).select(
        *CELL_KEY, "value", "sheet_id"
    )


def collect_cells_by_region(cells: DataFrame, cell: Column) -> DataFrame:
    """Collect a `cells` array per source and region. Each array has at most one entry per calendar day."""
    return (
        cells.repartition(*REGION_SERIES_KEY)
        .groupBy(*REGION_SERIES_KEY)
        .agg(F.collect_list(cell).alias("cells"))
    )
