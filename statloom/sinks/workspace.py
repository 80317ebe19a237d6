"""Folders in the shared location that the cluster names in `spark.checkpoint.dir`.

Only folders that this module has named itself, in this process, are ever removed.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cache
from itertools import count
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from statloom.files import get_fs_and_path
from statloom.sinks.parquet import overwrite

# Writes a DataFrame to a new table and reads it back.
Store = Callable[[DataFrame], DataFrame]


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors, without registering it for cleanup."""
    return f"{_get_shared_root(spark).rstrip('/')}/{purpose}-{uuid4().hex[:12]}"


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder path that is deleted at process exit, since a lazy DataFrame may read it until then."""
    folder, cleanup = _new_folder_with_cleanup(spark, purpose)
    atexit.register(cleanup)
    return folder


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage of `df` by writing it to a temporary folder that survives executor loss."""
    return _stored(df, new_temp_folder(df.sparkSession, purpose))


@contextmanager
def scratch_store(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like `materialise` whose tables are only valid inside the context and deleted on exit."""
    folder, cleanup = _new_folder_with_cleanup(spark, purpose)
    table_ids = count()
    try:
        yield lambda df: _stored(df, f"{folder}/{next(table_ids)}")
    finally:
        cleanup()


def _stored(df: DataFrame, folder: str) -> DataFrame:
    return overwrite(df, folder, compression="zstd")


def _new_folder_with_cleanup(
    spark: SparkSession, purpose: str
) -> tuple[str, Callable[[], None]]:
    folder = new_shared_folder(spark, purpose)
    file_system, hadoop_path = get_fs_and_path(spark, folder)

    def cleanup() -> None:
        # Best effort: a failed delete (e.g. the JVM has already shut down) must not fail a finished job.
        with suppress(Py4JError, ConnectionError):
            file_system.delete(hadoop_path, True)

    return folder, cleanup


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    folder = tempfile.mkdtemp(prefix="statloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
