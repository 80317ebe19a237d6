"""Landing table schemas and readers. Each table is a `<name>.parquet` file or directory in the input directory."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.parsing import repartition_if_small

TABLE_SCHEMAS = {
    "source_catalog": (
        "source_id bigint, indicator_name string, layout string, page_url string, sheet_name string,"
        " physical_name string"
    ),
    "fetched_pages": "fetch_id bigint, source_id bigint, fetched_at timestamp, html string",
    "workbook_files": "workbook_id bigint, file_url string, fetched_at timestamp, xlsx_bytes binary",
    "staged_csv": "file_id bigint, source_id bigint, landed_at timestamp, csv_text string",
    "rate_rows": (
        "row_id bigint, source_id bigint, landed_at timestamp, date_text string, units_text string,"
        " value_text string"
    ),
    "sheet_rows": (
        "sheet_id bigint, row_no int, source_id bigint, landed_at timestamp, row_label string,"
        " cells array<string>"
    ),
    "selections": "selection_id bigint, dataset_id bigint, json_text string",
    "dimension_members": "member_key string, dim_role string, code string, member_name string",
    "sdmx_messages": (
        "message_id bigint, selection_id bigint, dataset_id bigint, fetched_at timestamp, xml_text string"
    ),
    "sdmx_series": (
        "record_id bigint, delivery_id bigint, dataset_id bigint, fetched_at timestamp,"
        " series_key array<struct<concept string, code string>>,"
        " attrs array<struct<concept string, attr_text string>>,"
        " obs array<struct<year_text string, value_text string>>"
    ),
    "code_lists": (
        "list_id bigint, delivery_id bigint, dataset_id bigint, fetched_at timestamp, concept string,"
        " codes array<struct<code string, parent_code string, descriptions array<string>>>"
    ),
    "raw_downloads": "download_id bigint, file_path string, modified_at timestamp, content binary",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema to avoid a schema inference pass."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Read a table of whole documents or large arrays, repartitioning small inputs to use every core."""
    return repartition_if_small(read_table(spark, input_dir, name))
