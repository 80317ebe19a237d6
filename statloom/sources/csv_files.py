"""Readers for staged rate and quote CSV files, stored as one whole file per row.

A file's records are split and sorted within its row, so parsing needs no shuffle and a
record's position never depends on input partitioning. Both readers replace `csv_text` with:

- `status`: 'empty', 'missing_column' or 'read';
- `points`: the records with a valid `date_from`, sorted by (date, position), with numbers still as strings;
- `skipped_records`: the count of all other records, excluding a rate file's header.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.dates import parse_date
from statloom.functions.numbers import parse_number
from statloom.operators.intervals import to_intervals
from statloom.operators.parsing import with_columns_evaluated_once

# Header names of the date and value columns in a rate table.
DATE_TITLE = "Дата"
RATE_TITLE = "Ставка"

QUOTE_RECORD_SCHEMA = "date_text string, units_text string, value_text string"

# Matches a comma and captures the following field without its enclosing quotes.
_FIELD = r',"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)'


def find_column_position(header: Column, column_name: str) -> Column:
    """Return the 1-based position of the first header field equal to `column_name`, or null if there is none."""
    position = F.array_position(header, column_name).cast("int")
    return F.when(position > 0, position)


def read_rate_files(files: DataFrame) -> DataFrame:
    """Parse each file using its own header, which may list the columns in any order."""
    header = _split_fields(F.get("records", 0))
    files_with_positions = with_columns_evaluated_once(
        _with_records(files),
        date_at=find_column_position(header, DATE_TITLE),
        value_at=find_column_position(header, RATE_TITLE),
    )
    has_required_columns = F.expr("date_at IS NOT NULL AND value_at IS NOT NULL")
    points = F.transform(
        F.transform(F.slice("records", 2, F.size("records")), _split_fields),
        lambda fields, position: _point_struct(
            position,
            date_text=F.when(has_required_columns, F.try_element_at(fields, "date_at")),
            value_text=F.try_element_at(fields, "value_at"),
            units_text=F.expr("CAST(NULL AS string)"),
        ),
    )
    status = F.when(has_required_columns, "read").otherwise("missing_column")
    return _with_points(files_with_positions, points, status, header_records=1).drop(
        "date_at", "value_at"
    )


def read_quote_files(files: DataFrame) -> DataFrame:
    """Parse each file as date, units and value. Banner lines at any position have no valid date and are skipped."""
    points = F.transform(
        F.transform(
            "records",
            lambda record: F.from_csv(record, QUOTE_RECORD_SCHEMA, {"escape": '"'}),
        ),
        lambda row, position: _point_struct(
            position, row["date_text"], row["value_text"], row["units_text"]
        ),
    )
    return _with_points(_with_records(files), points, F.lit("read"), header_records=0)


FILE_READERS = {"rate": read_rate_files, "quote": read_quote_files}


def explode_file_intervals(files: DataFrame, open_end: date) -> DataFrame:
    """Explode parsed files into one row per point, with `date_from`, `date_to`, `value` and `units`."""
    points = files.select("*", F.inline(to_intervals(F.col("points"), open_end))).drop(
        "points"
    )
    return points.withColumns(
        {name: parse_number(F.col(f"{name}_text")) for name in ("value", "units")}
    )


def _with_records(files: DataFrame) -> DataFrame:
    """Strip any leading byte order mark and split `csv_text` into non-empty lines."""
    text = F.regexp_replace(F.coalesce("csv_text", F.lit("")), "\\A\ufeff", "")
    return with_columns_evaluated_once(
        files, records=F.array_remove(F.split(text, r"\r?\n"), "")
    ).drop("csv_text")


def _split_fields(record: Column) -> Column:
    """Split a record with any number of fields, which `from_csv` doesn't support. Embedded quotes stay doubled."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD))


def _point_struct(
    position: Column, date_text: Column, value_text: Column, units_text: Column
) -> Column:
    return F.struct(
        parse_date(date_text).alias("date_from"),
        position.alias("position"),
        value_text.alias("value_text"),
        units_text.alias("units_text"),
    )


def _with_points(
    files: DataFrame, points: Column, status: Column, header_records: int
) -> DataFrame:
    valid_points = F.sort_array(
        F.filter(points, lambda point: point["date_from"].isNotNull())
    )
    status_columns = {
        "status": F.when(F.size("records") == 0, "empty").otherwise(status),
        "skipped_records": F.expr(
            f"greatest(size(records) - {header_records}, 0) - size(points)"
        ),
    }
    return (
        with_columns_evaluated_once(files, points=valid_points)
        .withColumns(status_columns)
        .drop("records")
    )
