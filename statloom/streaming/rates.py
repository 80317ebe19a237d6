"""Streaming job that incrementally maintains rate validity intervals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE
from statloom.plans.rates.interval_table import IntervalTable
from statloom.sinks.workspace import new_shared_folder
from statloom.streaming.runner import MergingStream


def stream_rate_intervals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stream rate rows into a validity interval table and return it with open intervals closed at `run_date`."""
    stream = RateIntervalStream(
        spark, output_dir or new_shared_folder(spark, "rate-stream")
    )
    return stream.run(input_dir, every).withColumn(
        "date_to", F.coalesce("date_to", F.lit(run_date))
    )


class RateIntervalStream(MergingStream):
    """Merges new, late, duplicate and corrected rows into an interval table. The latest intervals stay open-ended."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._intervals = IntervalTable(spark, f"{output_dir}/intervals")

    def arrivals(self, landing_dir: str) -> DataFrame:
        return self.landed(landing_dir, "rate_rows").drop("units_text")

    def update(self, batch_df: DataFrame) -> None:
        self._intervals.merge(batch_df)

    def read(self) -> DataFrame:
        return self._intervals.read().drop("change")
