"""The transform step of the indicator load: convert each layout's staged tables or workbooks to panel rows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.dates import parse_date
from statloom.functions.numbers import parse_number
from statloom.functions.regions import is_region
from statloom.operators.intervals import with_date_to
from statloom.operators.matrix import HEADER_ROW, unpivot
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.plans.indicators.staging import StagingArea
from statloom.sinks.parquet import overwrite
from statloom.sources.csv_files import DATE_TITLE, RATE_TITLE, find_column_position
from statloom.sources.workbook import cell_date, cell_number, read_worksheets


@dataclass(frozen=True)
class TransformResult:
    """The validity intervals and data quality findings from one layout's transform."""

    intervals: DataFrame
    # Keyed by `source_id`: the `problem` that makes a staged source unusable, and a sheet's `dropped_rows` count.
    findings: DataFrame


def transform_rates(staging: StagingArea, run_date: date) -> TransformResult:
    """Transform rate tables, using the first row as the header to locate the date and rate columns."""
    rows = staging.tables("rate")
    is_header = F.col("row_no") == 1
    date_pos, value_pos = (
        find_column_position(F.col("cells"), title)
        for title in (DATE_TITLE, RATE_TITLE)
    )
    # Each window partition holds only one page's rows, and building the intervals reuses this partitioning.
    source_window = Window.partitionBy("source_id")
    rows_with_positions = rows.withColumns(
        {
            "date_at": F.max(F.when(is_header, date_pos)).over(source_window),
            "value_at": F.max(F.when(is_header, value_pos)).over(source_window),
        }
    )
    data_rows = rows_with_positions.where(~is_header & F.col("value_at").isNotNull())
    invalid_headers = rows.where(is_header & (date_pos.isNull() | value_pos.isNull()))
    return TransformResult(
        _build_national_intervals(
            data_rows, F.col("date_at"), F.col("value_at"), run_date
        ).join(_get_indicator_names(staging), "source_id"),
        invalid_headers.select("source_id", *_problem_columns("missing_column")),
    )


def transform_quotes(staging: StagingArea, run_date: date) -> TransformResult:
    """Transform quote tables with date, units and value columns. Banner and header rows have no date, so are dropped."""
    rows = staging.tables("quote")
    return TransformResult(
        _build_national_intervals(rows, F.lit(1), F.lit(3), run_date).join(
            _get_indicator_names(staging), "source_id"
        ),
        rows.select("source_id", *_problem_columns("")).limit(0),
    )


def transform_matrices(staging: StagingArea, run_date: date) -> TransformResult:
    """Parse workbooks once into the staging area and unpivot them. Dates and numbers may be typed cells or text."""
    sheets = overwrite(
        read_worksheets(staging.workbooks(), only_sheet="sheet_name"),
        f"{staging.folder}/worksheets",
    )
    headers = sheets.where(F.col("row_no") == HEADER_ROW).select(
        "source_id", _parse_row_values(cell_date, parse_date).alias("dates")
    )
    label = F.get("texts", 0)
    is_data = F.col("row_no") > HEADER_ROW
    has_region_label = F.get("kinds", 0).eqNullSafe("text") & is_region(label)
    region_rows = sheets.where(is_data & has_region_label).select(
        "source_id",
        label.alias("region"),
        _parse_row_values(cell_number, parse_number).alias("cells"),
    )
    cells = unpivot(
        region_rows,
        headers.join(_get_indicator_names(staging), "source_id"),
        "source_id",
        run_date,
    )
    is_dated_header = (F.col("row_no") == HEADER_ROW) & F.exists(
        _parse_row_values(cell_date, parse_date), F.isnotnull
    )
    loaded_rows = F.when(
        F.bool_or(is_dated_header), F.count_if(is_data & has_region_label)
    ).otherwise(0)
    findings = sheets.groupBy("source_id").agg(
        F.max("problem").alias("problem"),
        (F.count_if(is_data) - loaded_rows).alias("dropped_rows"),
    )
    return TransformResult(cells.withColumnRenamed("cell", "value"), findings)


TRANSFORMS = {
    "rate": transform_rates,
    "quote": transform_quotes,
    "matrix": transform_matrices,
}


def _problem_columns(problem: str) -> list[Column]:
    return [
        F.lit(problem).alias("problem"),
        F.lit(None).cast("bigint").alias("dropped_rows"),
    ]


def _get_indicator_names(staging: StagingArea) -> DataFrame:
    return staging.manifest().select("source_id", "indicator")


def _build_national_intervals(
    rows: DataFrame, date_pos: Column, value_pos: Column, run_date: date
) -> DataFrame:
    points = with_columns_evaluated_once(
        rows,
        date_from=parse_date(F.try_element_at("cells", date_pos)),
        value=parse_number(F.try_element_at("cells", value_pos)),
    )
    return with_date_to(
        points.where(F.col("date_from").isNotNull()),
        ["source_id"],
        run_date,
        ["row_no"],
    )


def _parse_row_values(
    parse_typed: Callable[[Column, Column], Column],
    parse_text: Callable[[Column], Column],
) -> Column:
    """Parse the values of a worksheet row, excluding the leading label cell."""
    values = F.zip_with(
        "kinds",
        "texts",
        lambda kind, text: F.when(kind == "text", parse_text(text)).otherwise(
            parse_typed(kind, text)
        ),
    )
    return F.slice(values, 2, F.size("kinds"))
