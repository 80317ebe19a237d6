"""Streaming job that decodes series records against code lists arriving before or after them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.codelists import (
    DELIVERY_CODE,
    LIST_ORDER,
    PANEL_DIMENSIONS,
    code_entries,
    decode_records,
    delivery_labels,
    key_columns,
)
from statloom.operators.id_sets import (
    ID_SET_COLUMNS,
    ID_SET_SCHEMA,
    to_id_sets,
    explode_id_sets,
    union_id_sets,
)
from statloom.session import cached
from statloom.sinks.merged import KeyedTable, MergedTable
from statloom.sinks.workspace import new_shared_folder
from statloom.streaming.runner import MergingStream

_LABEL_SCHEMA = "delivery_id bigint, concept string, code string, list_id bigint, code_pos int, label string"
_KEY_COLUMNS = [
    f"{dimension}_{suffix}"
    for dimension in PANEL_DIMENSIONS
    for suffix in ("concept", "code")
]
_RECORD_SCHEMA = ", ".join(
    [
        ID_SET_SCHEMA,
        "delivery_id bigint",
        *(f"{name} string" for name in (*_KEY_COLUMNS, *PANEL_DIMENSIONS, "status")),
    ]
)


def stream_decode_join(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join streamed series records to their code list labels, marking unmatched records as 'waiting'."""
    return DecodeStream(spark, output_dir or new_shared_folder(spark, "decoding")).run(
        input_dir, every
    )


class DecodeStream(MergingStream):
    """Marks a record 'decoded' once its region and type both match a code list, and 'waiting' until then.

    An earlier code list can arrive late and take precedence, so records retain their join keys and
    affected deliveries are decoded again. Adjacent records with the same key are compacted into one row.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._labels = MergedTable(
            spark, f"{output_dir}/labels", _LABEL_SCHEMA, delivery_labels
        )
        merge_keys = ["first_id", "delivery_id", *_KEY_COLUMNS]
        self._records = KeyedTable(
            spark, f"{output_dir}/records", _RECORD_SCHEMA, merge_keys
        )

    def arrivals(self, landing_dir: str) -> DataFrame:
        records_df = self.landed(landing_dir, "sdmx_series")
        codes_df = code_entries(self.landed(landing_dir, "code_lists"))
        keys_df = to_id_sets(
            records_df.select(
                "record_id", "delivery_id", *key_columns(PANEL_DIMENSIONS)
            )
        )
        return keys_df.unionByName(
            codes_df.select(*DELIVERY_CODE, *LIST_ORDER, "label"),
            allowMissingColumns=True,
        )

    def update(self, batch_df: DataFrame) -> None:
        with cached(union_id_sets(batch_df)) as incoming_df:
            self._labels.merge(incoming_df.where("list_id IS NOT NULL"))
            affected_df = incoming_df.select("delivery_id")
            records_df = incoming_df.where("list_id IS NULL").unionByName(
                self._records.read(affected_df), True
            )
            self._records.merge_changes(
                _decode_with_status(self._labels.read(affected_df), records_df),
                affected_df,
            )

    def read(self) -> DataFrame:
        return explode_id_sets(self._records.read().drop(*_KEY_COLUMNS, "written"))


def _decode_with_status(labels_df: DataFrame, records_df: DataFrame) -> DataFrame:
    keys_df = union_id_sets(
        records_df.select(*ID_SET_COLUMNS, "delivery_id", *_KEY_COLUMNS)
    )
    status = F.expr("if(region_known AND type_indicator_known, 'decoded', 'waiting')")
    return decode_records(keys_df, labels_df, PANEL_DIMENSIONS).withColumn(
        "status", status
    )
