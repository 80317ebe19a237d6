"""Small-file I/O helpers for the session's Hadoop file systems (HDFS, object stores, local disk)."""

import json
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_records(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's JSON records, or an empty list if it doesn't exist."""
    return [
        name.removesuffix(".json")
        for name in list_names(spark, directory)
        if name.endswith(".json")
    ]


def read_record(spark: SparkSession, directory: str, name: str) -> dict:
    """Read a record written by `write_record`."""
    fs, hadoop_path = get_fs_and_path(spark, f"{directory}/{name}.json")
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_record(spark: SparkSession, directory: str, name: str, record: dict) -> None:
    """Atomically write a small JSON file, never overwriting an existing one."""
    temp_path = f"{directory}/{name}.{uuid4().hex}.draft"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(record).encode())
    rename(spark, temp_path, f"{directory}/{name}.json")


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a staged file or directory to its final path, failing if the destination already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")
