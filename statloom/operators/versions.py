"""Build SCD Type 2 histories from timestamped snapshots of values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.long_groups import (
    lead_value,
    ordered_groups,
    lag_non_null,
    row_number,
)
from statloom.sinks.workspace import materialise


def build_value_versions(
    snapshots: DataFrame, keys: Sequence[str], time_col: str, value: str
) -> DataFrame:
    """Return one row per validity interval in which a key's non-null `value` was unchanged.

    `snapshots` has one row per key and `time_col`. The result contains the keys, `version_no`, the value,
    `previous_value`, `valid_from` and the exclusive `valid_to`, which is null for the current version.
    Reverting to an earlier value starts a new version.
    """
    materialised = materialise(snapshots.select(*keys, time_col, value), "sightings")
    versions = (
        ordered_groups(materialised, keys, [time_col])
        .with_columns(previous_value=lag_non_null(F.col(value)))
        .where(~F.col(value).eqNullSafe(F.col("previous_value")))
        .with_columns(version_no=row_number(), valid_to=lead_value(F.col(time_col)))
        .rows()
    )
    return versions.select(
        *keys,
        F.col("version_no").cast("int"),
        value,
        "previous_value",
        F.col(time_col).alias("valid_from"),
        "valid_to"
    )
