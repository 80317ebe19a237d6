"""Streaming job that tracks the latest and previous monthly observation of each series."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from statloom.operators.latest import keep_latest
from statloom.operators.observations import (
    FETCH_ORDER,
    OBSERVATION_KEY,
    SERIES_KEY,
    get_valid_entries,
)
from statloom.sinks.merged import MergedTable
from statloom.sinks.workspace import new_shared_folder
from statloom.streaming.runner import MergingStream

_SCHEMA = (
    "dataset_id bigint, region_code string, type_code string, goods_code string, month_start date, value double,"
    " fetched_at timestamp, record_id bigint, obs_pos int"
)


def stream_latest_observation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream series records and return the latest and previous monthly observation of each series."""
    return LatestObservationStream(
        spark, output_dir or new_shared_folder(spark, "board")
    ).run(input_dir, every)


class LatestObservationStream(MergingStream):
    """Stores only the latest two months per series, since an evicted month can never re-enter the top two."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._months = MergedTable(
            spark, f"{output_dir}/board", _SCHEMA, _get_latest_two_months
        )

    def arrivals(self, landing_dir: str) -> DataFrame:
        return get_valid_entries(self.landed(landing_dir, "sdmx_series"))

    def update(self, batch_df: DataFrame) -> None:
        self._months.merge(batch_df)

    def read(self) -> DataFrame:
        ranked_df = self._months.read().select(
            *OBSERVATION_KEY,
            "value",
            "fetched_at",
            F.lead("month_start").over(_latest_first_window()).alias("previous_month"),
            F.lead("value").over(_latest_first_window()).alias("previous_value"),
            F.row_number().over(_latest_first_window()).alias("recency"),
        )
        return ranked_df.where(F.col("recency") == 1).drop("recency")


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy(F.desc("month_start"))


def _get_latest_two_months(entries: DataFrame) -> DataFrame:
    deduped_df = keep_latest(entries, OBSERVATION_KEY, FETCH_ORDER)
    return deduped_df.withColumn(
        "recency", F.row_number().over(_latest_first_window())
    ).where(F.col("recency") <= 2)
