"""Upsert batches of new and revised records into a table of current observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.batches import filter_to_batch, collect_batch_starts
from statloom.operators.observations import (
    FETCH_ORDER,
    OBSERVATION_KEY,
    get_valid_entries,
)
from statloom.sinks.merged import MergedTable
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.tables import read_table

_SCHEMA = (
    "dataset_id bigint, region_code string, type_code string, goods_code string, month_start date, value double,"
    " delivery_id bigint, fetched_at timestamp, first_fetched_at timestamp, record_id bigint, obs_pos int"
)


class ObservationTable:
    """A table with one row per series and month. Each batch writes only its own observations.

    Rows retain the ordering columns used to pick the latest version, so merges are idempotent and
    independent of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergedTable(spark, folder, _SCHEMA, _merge_observations)

    def merge(self, records: DataFrame) -> None:
        """Upsert the valid observations in `records` by series and month. No rows are deleted."""
        entries = get_valid_entries(records, "delivery_id").withColumn(
            "first_fetched_at", F.col("fetched_at")
        )
        self._table.merge(entries)

    def read(self) -> DataFrame:
        """Return the current observations with their delivery ids and first and last fetch timestamps."""
        return self._table.read().drop("record_id", "obs_pos")


def observation_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archive into an observation table, one UTC quarter of `fetched_at` at a time.

    The first batch is merged twice to simulate a redelivery; the second merge has no effect.
    """
    records = read_table(spark, input_dir, "sdmx_series")
    table = ObservationTable(
        spark, output_dir or new_shared_folder(spark, "observations")
    )
    quarters = collect_batch_starts(records, "quarter")
    for quarter in quarters[:1] + quarters:
        table.merge(filter_to_batch(records, quarter, "quarter"))
    return table.read()


def _merge_observations(candidates: DataFrame) -> DataFrame:
    merged = candidates.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct(*FETCH_ORDER, "value", "delivery_id")).alias("winner"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return merged.select(*OBSERVATION_KEY, "winner.*", "first_fetched_at")
