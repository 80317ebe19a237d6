"""Incrementally upsert rate rows into a persisted table of validity intervals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import CUTOFF_TIMESTAMP
from statloom.operators.intervals import with_date_to
from statloom.operators.points import LANDING_ORDER, POINT_KEY, get_valid_rate_rows
from statloom.sinks.merged import KeyedTable
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.tables import read_table

_SCHEMA = "source_id bigint, date_from date, date_to date, value double, landed_at timestamp, row_id bigint, change string"


def rate_interval_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = CUTOFF_TIMESTAMP,
) -> DataFrame:
    """Build the interval table from rows landed before `cut_off`, then upsert the remaining rows.

    `change` is 'inserted', 'revalued', 'reclosed' (only `date_to` changed) or 'unchanged'.
    """
    rate_rows = read_table(spark, input_dir, "rate_rows")
    table = IntervalTable(
        spark, output_dir or new_shared_folder(spark, "rate-intervals")
    )
    table.merge(rate_rows.where(F.col("landed_at") < cut_off))
    table.merge(rate_rows.where(F.col("landed_at") >= cut_off))
    return table.read().drop("row_id")


class IntervalTable:
    """A table with one interval per source and date, supporting upserts of new, late-arriving and corrected rows.

    Rows keep the ordering columns used for deduplication, so the intervals don't depend on arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _SCHEMA, POINT_KEY)

    def merge(self, rate_rows: DataFrame) -> None:
        """Upsert raw rows, closing and splitting the intervals they fall into. Only changed intervals are written."""
        existing = self._table.read(rate_rows.select("source_id"))
        merged = _merge_intervals(
            existing.unionByName(
                get_valid_rate_rows(rate_rows), allowMissingColumns=True
            )
        )
        self._table.merge(merged.where(~_interval_state().eqNullSafe(F.col("before"))))

    def read(self) -> DataFrame:
        """Return the intervals with their `change` type from the latest merge. Each source's last is open-ended."""
        in_latest_merge = F.col("written") == self._table.version
        change_type = F.when(in_latest_merge, F.col("change")).otherwise("unchanged")
        return self._table.read().select(
            *POINT_KEY, "date_to", "value", "row_id", change_type.alias("change")
        )


def _interval_state() -> Column:
    return F.struct("value", "date_to", *LANDING_ORDER)


def _merge_intervals(candidates: DataFrame) -> DataFrame:
    existing_state = F.when(F.col("written").isNotNull(), _interval_state())
    latest_points = (
        candidates.groupBy(*POINT_KEY)
        .agg(
            F.max(F.struct(*LANDING_ORDER, "value")).alias("winner"),
            F.max(existing_state).alias("before"),
        )
        .select(*POINT_KEY, "winner.*", "before")
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("value") != F.col("before.value"), "revalued")
        .when(~F.col("date_to").eqNullSafe(F.col("before.date_to")), "reclosed")
        .otherwise("unchanged")
    )
    return with_date_to(latest_points, ["source_id"], open_end=None).withColumn(
        "change", change_type
    )
