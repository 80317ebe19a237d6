"""Ingest a fetcher's download folder into the landing tables that the loads read.

A fetcher saves its downloads under these paths, where NAME is any name and HREF a percent-encoded link:

    pages/SOURCE_ID/NAME.html
    workbooks/HREF/NAME.xlsx
    selections/DATASET_ID/SELECTION_ID/NAME.json        only the latest file per selection is kept
    replies/DATASET_ID/SELECTION_ID/NAME.xml

A file's modification time is used as its fetch timestamp.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.defaults import SITE_URL
from statloom.files import exists
from statloom.operators.latest import keep_latest
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.session import run_concurrently
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder, new_temp_folder
from statloom.sources.folders import read_files
from statloom.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["land_raw_files"]

_ID = "([0-9]{1,18})"
_HREF = "((?:[A-Za-z0-9._~-]++|%[0-9A-Fa-f]{2})++)"


class _FileKind(NamedTuple):
    """A file kind's path pattern, target table, and that table's id and content column names."""

    pattern: str
    table: str
    id_column: str
    content_column: str


_FILE_KINDS = {
    "page": _FileKind(
        rf"\Apages/{_ID}/[^/]+\.html\z", "fetched_pages", "fetch_id", "html"
    ),
    "workbook": _FileKind(
        rf"\Aworkbooks/{_HREF}/[^/]+\.xlsx\z",
        "workbook_files",
        "workbook_id",
        "xlsx_bytes",
    ),
    "selection": _FileKind(
        rf"\Aselections/{_ID}/{_ID}/[^/]+\.json\z",
        "selections",
        "selection_id",
        "json_text",
    ),
    "reply": _FileKind(
        rf"\Areplies/{_ID}/{_ID}/[^/]+\.xml\z",
        "sdmx_messages",
        "message_id",
        "xml_text",
    ),
}
_REPORT_COLUMNS = [
    "download_id",
    "kind",
    "status",
    "source_id",
    "dataset_id",
    "selection_id",
    "file_url",
]


def land_raw_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Ingest downloaded pages, workbooks, selections and replies into landing tables, and report each file's status.

    `input_dir` is the download folder itself, or holds its files as the table `raw_downloads`. Once a catalogue is
    added, `output_dir` is the input of both loads. A leading BOM is stripped from text files, and nothing is parsed.

    `status` is 'unknown_path', 'bad_encoding' (text that isn't valid UTF-8), 'superseded' or 'landed'. Files with the
    first two statuses are written to `quarantine`. `fetched_at` and `content_sha256` come from the written rows.
    """
    output_dir = output_dir or new_shared_folder(spark, "landed")
    classified_files = _classify_downloads(_read_downloads(spark, input_dir), site_url)
    # Scan the downloads once, so that each table then reads only its own partition.
    files = overwrite(
        classified_files, new_temp_folder(spark, "sorted-downloads"), ["status", "kind"]
    )
    is_valid = F.col("status") == "landed"
    selection_files = files.where(is_valid & (F.col("kind") == "selection"))
    latest_selections = keep_latest(
        selection_files, ["selection_id"], ["modified_at", "download_id"]
    )

    def write_landing_table(kind_name: str, kind: _FileKind) -> DataFrame:
        table_files = (
            latest_selections
            if kind_name == "selection"
            else files.where(is_valid & (F.col("kind") == kind_name))
        )
        landed_rows = overwrite(
            _to_landing_table(table_files, kind), f"{output_dir}/{kind.table}.parquet"
        )
        digest = F.sha2(kind.content_column, 256).alias("content_sha256")
        if kind_name == "selection":
            return landed_rows.join(
                table_files.select("selection_id", "download_id"), "selection_id"
            ).select("download_id", digest)
        return landed_rows.select(
            F.col(kind.id_column).alias("download_id"), "fetched_at", digest
        )

    rejected_files = files.where(~is_valid).select(
        "download_id", "file_path", "status", "content"
    )
    _, *metadata_per_table = run_concurrently(
        spark,
        partial(
            write_report,
            rejected_files,
            f"{output_dir}/quarantine",
            refused_files=F.count("*"),
        ),
        *(partial(write_landing_table, *kind) for kind in _FILE_KINDS.items()),
    )
    landed_metadata = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metadata_per_table
    )
    status = F.when(
        is_valid & F.col("content_sha256").isNull(), "superseded"
    ).otherwise(F.col("status"))
    report = (
        files.select(*_REPORT_COLUMNS)
        .join(landed_metadata, "download_id", "left")
        .withColumn("status", status)
    )
    return report.select(*_REPORT_COLUMNS, "fetched_at", "content_sha256")


def _read_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    if exists(spark, f"{input_dir}/raw_downloads.parquet"):
        return read_table(spark, input_dir, "raw_downloads")
    return read_files(spark, input_dir).withColumn(
        "download_id", F.xxhash64("file_path")
    )


def _classify_downloads(downloads: DataFrame, site_url: str) -> DataFrame:
    """Add the metadata parsed from each file's path, and a preliminary `status` based on that file alone."""
    path, kind = F.col("file_path"), F.col("kind")

    def extract_path_part(kind_name: str, group: int) -> Column:
        return F.nullif(
            F.regexp_extract(path, _FILE_KINDS[kind_name].pattern, group), F.lit("")
        )

    with_url = with_columns_evaluated_once(
        downloads,
        file_url=F.concat(
            F.lit(site_url), _url_decode_strict(extract_path_part("workbook", 1))
        ),
    )
    kind_conditions = {
        kind_name: path.rlike(file_kind.pattern)
        for kind_name, file_kind in _FILE_KINDS.items()
    }
    kind_conditions["workbook"] = F.col("file_url").isNotNull()
    with_metadata = with_columns_evaluated_once(
        with_url,
        kind=F.coalesce(
            *(
                F.when(condition, kind_name)
                for kind_name, condition in kind_conditions.items()
            )
        ),
        source_id=extract_path_part("page", 1).cast("bigint"),
        dataset_id=F.coalesce(
            extract_path_part("selection", 1), extract_path_part("reply", 1)
        ).cast("bigint"),
        selection_id=F.coalesce(
            extract_path_part("selection", 2), extract_path_part("reply", 2)
        ).cast("bigint"),
    )
    has_bad_encoding = (kind != "workbook") & ~F.is_valid_utf8(
        F.col("content").cast("string")
    )
    status = (
        F.when(kind.isNull(), "unknown_path")
        .when(has_bad_encoding, "bad_encoding")
        .otherwise("landed")
    )
    return with_metadata.withColumn("status", status)


def _url_decode_strict(href: Column) -> Column:
    """Decode a percent-encoded string. Return null for invalid UTF-8, which `url_decode` would silently accept."""
    hex_chunks = F.transform(
        F.regexp_extract_all(href, F.lit("%..|[^%]+"), 0),
        lambda token: F.when(
            token.startswith("%"), F.substr(token, F.lit(2))
        ).otherwise(F.hex(token)),
    )
    return F.try_validate_utf8(F.unhex(F.array_join(hex_chunks, "")).cast("string"))


def _to_landing_table(files: DataFrame, kind: _FileKind) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS[kind.table])
    content = F.col("content")
    if schema[kind.content_column].dataType.typeName() == "string":
        has_bom = F.startswith(content, F.lit("\ufeff".encode()))
        content = (
            F.when(has_bom, F.substr(content, F.lit(4)))
            .otherwise(content)
            .cast("string")
        )
    column_mapping = {kind.content_column: content, "fetched_at": F.col("modified_at")}
    if kind.id_column not in files.columns:
        column_mapping[kind.id_column] = F.col("download_id")
    return files.withColumns(column_mapping).select(*schema.names)
