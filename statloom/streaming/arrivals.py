"""Daily volume and data quality metrics for incoming SDMX series records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import is_year, month_number, utc_date
from statloom.functions.numbers import is_number
from statloom.functions.series_keys import PERIOD, attribute_text, has_valid_key
from statloom.operators.id_sets import (
    ID_SET_SCHEMA,
    to_id_sets,
    id_set_size,
    union_id_sets,
)
from statloom.session import cached
from statloom.sinks.merged import KeyedTable, MergedTable
from statloom.sinks.workspace import new_shared_folder
from statloom.streaming.runner import MergingStream

_MEASURES = ("bad_keys", "observations", "bad_months", "bad_numbers")
_DAY_KEY = ["dataset_id", "fetch_date"]
_DAY_SCHEMA = "dataset_id bigint, fetch_date date"
_MEASURE_SCHEMA = ", ".join(f"{name} bigint" for name in _MEASURES)


def stream_arrival_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream series records into counts of records, observations and validation errors per dataset and UTC day."""
    return ArrivalCountStream(
        spark, output_dir or new_shared_folder(spark, "arrivals")
    ).run(input_dir, every)


class ArrivalCountStream(MergingStream):
    """Counts each record exactly once, no matter how late its duplicates arrive.

    Duplicates of a record have the same fetch date. Seen IDs are kept as state, so a micro-batch only recomputes
    counts for the datasets and days it contains.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        seen_schema = f"{_DAY_SCHEMA}, {_MEASURE_SCHEMA}, {ID_SET_SCHEMA}"
        self._seen = MergedTable(
            spark, f"{output_dir}/seen", seen_schema, union_id_sets
        )
        self._counts = KeyedTable(
            spark,
            f"{output_dir}/counts",
            f"{_DAY_SCHEMA}, records bigint, {_MEASURE_SCHEMA}",
            _DAY_KEY,
        )

    def arrivals(self, landing_dir: str) -> DataFrame:
        obs_count = _count(F.col("obs"))
        valid_year_count = _count(F.filter("obs.year_text", is_year))
        valid_month_count = F.when(
            month_number(attribute_text(PERIOD)).isNotNull(), valid_year_count
        ).otherwise(0)
        records = self.landed(landing_dir, "sdmx_series").select(
            "dataset_id",
            utc_date("fetched_at").alias("fetch_date"),
            "record_id",
            (~has_valid_key()).cast("bigint").alias("bad_keys"),
            obs_count.alias("observations"),
            (obs_count - valid_month_count).alias("bad_months"),
            (obs_count - _count(F.filter("obs.value_text", is_number))).alias(
                "bad_numbers"
            ),
        )
        return to_id_sets(records)

    def update(self, batch: DataFrame) -> None:
        with cached(union_id_sets(batch)) as batch_id_sets:
            self._seen.merge(batch_id_sets)
            affected_days = batch_id_sets.select(*_DAY_KEY)
            totals = (
                F.sum(F.col(name) * id_set_size()).alias(name) for name in _MEASURES
            )
            self._counts.merge(
                self._seen.read(affected_days)
                .groupBy(*_DAY_KEY)
                .agg(F.sum(id_set_size()).alias("records"), *totals)
            )

    def read(self) -> DataFrame:
        return self._counts.read().drop("written")


def _count(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")
