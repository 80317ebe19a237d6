"""Read raw files as DataFrame rows. Spark treats files whose names begin with `_` or `.` as hidden."""

from datetime import UTC, datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.files import get_fs_and_path, qualify_path


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the `file_path` of every input file of `scan`, including empty files, which produce no rows."""
    paths = [path.replace(":///", ":/", 1) for path in scan.inputFiles()]
    return scan.sparkSession.createDataFrame(
        pa.table({"file_path": pa.array(paths, pa.string())})
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` recursively, returning each file's relative `file_path`, `modified_at` and full `content`."""
    scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    non_empty = scan.select(
        "_metadata.file_path", F.col("modificationTime").alias("modified_at"), "content"
    )
    # Safe to collect: this is a subset of the file listing, which the driver already holds.
    empty = list_input_files(scan).join(non_empty, "file_path", "left_anti").collect()
    rows = [
        {
            "file_path": path,
            "modified_at": _get_modification_time(spark, unquote(path)),
            "content": b"",
        }
        for (path,) in empty
    ]
    files = (
        non_empty.unionByName(spark.createDataFrame(pa.Table.from_pylist(rows)))
        if rows
        else non_empty
    )
    relative_path_start = len(qualify_path(spark, folder).rstrip("/")) + 2
    return files.withColumn(
        "file_path",
        F.substr(decode_path(F.col("file_path")), F.lit(relative_path_start)),
    )


def decode_path(file_path: Column) -> Column:
    """Decode a percent-encoded file URI reported by Spark, preserving literal `+` characters."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def extract_path_id(file_path: Column, pattern: str) -> Column:
    """Extract the ID matched by the `{id}` placeholder in the regex `pattern`; null if the path doesn't match."""
    return F.regexp_extract(
        file_path, pattern.replace("{id}", "(-?[0-9]+)"), 1
    ).try_cast("bigint")


def _get_modification_time(spark: SparkSession, path: str) -> datetime:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )
