"""Load indicators from directories of CSV files, where all files of a source form one series."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE
from statloom.files import exists
from statloom.functions.numbers import parse_number
from statloom.operators.long_groups import with_next_value
from statloom.sinks.panel import publish_panel
from statloom.sinks.parquet import write_report
from statloom.sinks.workspace import new_shared_folder, scratch_store
from statloom.sources.csv_files import FILE_READERS
from statloom.sources.folders import extract_path_id, read_files
from statloom.sources.tables import read_table


def csv_folder_panel_job(
    spark: SparkSession,
    input_dir: str,
    csv_dir: str | None = None,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the catalog's rate and quote sources from `csv_dir/<source_id>/<file_id>.csv` into a sorted `panel`.

    A source's records are ordered by date, file ID and position, and each is valid until the next. A file whose
    name does not match the pattern has a null ID, which sorts first. `files` reports each file's status and skipped
    records, and `missing_folders` lists sources with no files. Problems in either report do not fail the load.
    """
    output_dir = output_dir or new_shared_folder(spark, "csv-folder-panel")
    catalog = read_table(spark, input_dir, "source_catalog").where(
        F.col("layout").isin(*FILE_READERS)
    )
    sources = catalog.select(
        "source_id", "layout", F.col("indicator_name").alias("indicator")
    )
    with scratch_store(spark, "csv-texts") as store:
        csv_texts = store(
            _read_csv_texts(spark, csv_dir or f"{input_dir}/csv").join(
                sources, "source_id"
            )
        )
        parsed = (
            reader(csv_texts.where(F.col("layout") == layout))
            for layout, reader in FILE_READERS.items()
        )
        files = write_report(
            reduce(DataFrame.unionByName, parsed),
            f"{output_dir}/files",
            unusable_files=F.count_if(F.col("status") != "read"),
            skipped_records=F.sum("skipped_records"),
        )
    write_report(
        sources.join(files, "source_id", "left_anti"),
        f"{output_dir}/missing_folders",
        sources=F.count("*"),
    )

    points = files.select(
        "source_id", "indicator", "file_id", "name_hash", F.inline("points")
    )
    intervals = with_next_value(
        points,
        ["source_id"],
        ["date_from", "file_id", "name_hash", "position"],
        "next_date",
    )
    panel = intervals.select(
        "source_id",
        "file_id",
        "indicator",
        F.lit(None).cast("string").alias("region"),
        parse_number(F.col("value_text")).alias("value"),
        "date_from",
        F.coalesce("next_date", F.lit(run_date)).alias("date_to"),
    )
    return publish_panel(panel, f"{output_dir}/panel")


def _read_csv_texts(spark: SparkSession, csv_dir: str) -> DataFrame:
    empty_df = spark.createDataFrame([], "file_path string, content binary")
    path = F.col("file_path")
    return (read_files(spark, csv_dir) if exists(spark, csv_dir) else empty_df).select(
        extract_path_id(path, "^{id}/").alias("source_id"),
        extract_path_id(path, r"/{id}(\.[^/.]*)?$").alias("file_id"),
        F.xxhash64(path).alias("name_hash"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )
