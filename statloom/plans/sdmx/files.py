"""Load observations and the labelled panel directly from a directory of SDMX documents of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import parse_month
from statloom.functions.numbers import parse_number
from statloom.functions.series_keys import PERIOD, attribute_text
from statloom.operators.codelists import (
    PANEL_DIMENSIONS,
    code_entries,
    decode_records,
    delivery_labels,
    key_columns,
)
from statloom.operators.observations import OBSERVATION_KEY, parse_obs_entries
from statloom.operators.replies import panel_columns
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder, scratch_store
from statloom.sources.folders import extract_path_id
from statloom.sources.sdmx_files import SdmxFiles, read_sdmx_files


def sdmx_file_panel_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every XML file in `input_dir` with its own code lists, and write the observations to `panel`.

    `message_id` is the file name if numeric, or else a hash of the path. Series with an unknown region or type code
    are dropped, and an unknown month leaves the dates null. `report` has one row per file with its status and counts
    of both cases. An unreadable file contributes no panel rows, regardless of where it is corrupt.
    """
    output_dir = output_dir or new_shared_folder(spark, "sdmx-file-panel")
    files = read_sdmx_files(spark, input_dir)
    message_id = F.coalesce(
        extract_path_id(F.col("file_path"), r"/{id}(\.[^/.]*)?$"),
        F.xxhash64("file_path"),
    )
    with scratch_store(spark, "decoded-files") as store:
        series = store(_decode_series(files))
        rows = series.where("decodable").select(
            "file_path", *PANEL_DIMENSIONS, F.inline("observations")
        )
        panel = overwrite(
            rows.select(message_id.alias("message_id"), *panel_columns()),
            f"{output_dir}/panel",
        )
        error_counts = series.groupBy("file_path").agg(
            F.count_if(~F.col("decodable")).alias("undecodable_series"),
            F.sum(F.size(F.filter("observations.date_from", F.isnull))).alias(
                "unknown_months"
            ),
        )
        write_report(
            files.statuses().join(error_counts, "file_path", "left").fillna(0),
            f"{output_dir}/report",
            unreadable_files=F.count_if(F.col("status") != "ok"),
            series_with_unknown_codes=F.sum("undecodable_series"),
            unknown_months=F.sum("unknown_months"),
        )
    return panel


def scan_dataset_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read valid observations from the XML files in `input_dir/dataset_id=<id>/`, failing on any unreadable file."""
    files = read_sdmx_files(spark, input_dir)
    if unreadable_file := files.statuses().where(F.col("status") != "ok").first():
        raise ValueError(
            f"{unreadable_file.file_path} can't be read: {unreadable_file.status}"
        )
    records = files.series(
        extract_path_id(F.col("file_path"), "/dataset_id={id}/").alias("dataset_id")
    )
    return parse_obs_entries(records).select(*OBSERVATION_KEY, "value")


def _decode_series(files: SdmxFiles) -> DataFrame:
    """Return each series with its labels and typed `observations`, treating each file as an archive delivery."""
    labels = delivery_labels(
        code_entries(files.code_lists().withColumnRenamed("file_path", "delivery_id"))
    )
    observations = F.transform(
        "obs",
        lambda obs: F.struct(
            parse_number(obs["value_text"]).alias("indicator_value"),
            parse_month(obs["year_text"], attribute_text(PERIOD)).alias("date_from"),
        ),
    )
    records = files.series().select(
        F.col("file_path").alias("delivery_id"),
        *key_columns(PANEL_DIMENSIONS),
        observations.alias("observations"),
    )
    return decode_records(records, labels, PANEL_DIMENSIONS).select(
        F.col("delivery_id").alias("file_path"),
        *PANEL_DIMENSIONS,
        "observations",
        (F.col("region_known") & F.col("type_indicator_known")).alias("decodable"),
    )
