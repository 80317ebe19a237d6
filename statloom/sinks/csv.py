"""CSV output compatible with external tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from statloom.sinks.parquet import build_overwrite_writer

# Include a header, escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def overwrite_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `folder` with `df` in CSV format."""
    build_overwrite_writer(df, partition_by).csv(folder, **CSV_OPTIONS)
