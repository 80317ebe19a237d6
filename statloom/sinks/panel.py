"""The published indicator panel, where each row holds an indicator value and its validity interval."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.sinks.parquet import overwrite

# `region` is null for national series, and `date_to` is exclusive.
PANEL_COLUMNS = {
    "source_id": "bigint",
    "indicator": "string",
    "region": "string",
    "value": "double",
    "date_from": "date",
    "date_to": "date",
}


def union_panel_parts(*parts: DataFrame) -> DataFrame:
    """Conform the parts to the panel schema and union them, including each part exactly once."""
    columns = [F.col(name).cast(data_type) for name, data_type in PANEL_COLUMNS.items()]
    with_region = (
        part if "region" in part.columns else part.withColumn("region", F.lit(None))
        for part in parts
    )
    return reduce(
        DataFrame.unionByName, (part.select(*columns) for part in with_region)
    )


def publish_panel(panel: DataFrame, folder: str) -> DataFrame:
    """Overwrite the panel, ordered by date and then indicator, both descending, and read it back.

    The extra sort columns let the range partitioner split a date that is skewed towards one source.
    """
    sorted_panel = panel.orderBy(
        F.desc("date_from"), F.desc("indicator"), "source_id", "region", "value"
    )
    return overwrite(sorted_panel, folder)
