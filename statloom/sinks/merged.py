"""Merge-on-read Parquet tables whose write cost scales with batch size rather than table size.

Each batch is written as a new segment, and segments are combined on read. Size-tiered compaction merges segments
of similar size, so each row is rewritten a logarithmic number of times and few segments are live. Each merge is
committed by writing one small manifest to `_versions`, so an interrupted run leaves the last version intact.
Files are never deleted, and only one writer at a time is supported.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from math import log
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.files import write_record, list_records, read_record, size_in_bytes
from statloom.operators.latest import keep_latest
from statloom.sinks.parquet import read_partitions

SEGMENTS_PER_COMPACTION = 8


class MergedTable:
    """A merge-on-read table whose content is the result of applying `combine` to all batches.

    `combine` must give the same result regardless of how rows are batched or whether they are duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._combine = combine

    @property
    def version(self) -> int:
        """The number of batches merged so far."""
        return self._latest()["version"]

    def paths(self) -> list[str]:
        """Return the paths of the live segments. Other segments are no longer read."""
        return self._paths(self._latest()["segments"])

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with `filter_df` so only matching rows are combined."""
        segment_paths = self.paths()
        df = self._scan(segment_paths)
        if filter_df is not None:
            df = df.join(filter_df.distinct(), filter_df.columns, "left_semi")
        return (self._combine(df) if len(segment_paths) > 1 else df).select(
            *self._schema.names
        )

    def merge(self, batch: DataFrame) -> None:
        """Append a batch. Existing data is read only if compaction is triggered."""
        self._append(self._combine(batch))

    def _append(self, combined: DataFrame) -> None:
        previous_manifest = self._latest()
        segments = previous_manifest["segments"] | self._write(combined)
        while to_compact := _select_segments_to_compact(segments):
            compacted = self._write(self._combine(self._scan(self._paths(to_compact))))
            segments = {
                name: size for name, size in segments.items() if name not in to_compact
            } | compacted
        manifest = {"version": previous_manifest["version"] + 1, "segments": segments}
        write_record(
            self._spark,
            f"{self._folder}/_versions",
            f"{manifest['version']:010d}",
            manifest,
        )

    def _write(self, df: DataFrame) -> dict[str, int]:
        name = uuid4().hex[:12]
        (path,) = self._paths([name])
        df.select(*self._schema.names).write.parquet(path)
        return {name: size_in_bytes(self._spark, path)}

    def _latest(self) -> dict:
        versions = list_records(self._spark, f"{self._folder}/_versions")
        if not versions:
            return {"version": 0, "segments": {}}
        return read_record(self._spark, f"{self._folder}/_versions", versions[-1])

    def _paths(self, segments: Sequence[str]) -> list[str]:
        return [f"{self._folder}/segment-{name}" for name in segments]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return read_partitions(self._spark, self._folder, paths, self._schema)


class KeyedTable(MergedTable):
    """A table with one row per key. The `written` column holds the table version that last wrote the row."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(
            spark,
            folder,
            f"{schema}, written int",
            lambda df: keep_latest(df, keys, ["written"]),
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, which must have one row per key."""
        self._append(batch.withColumn("written", F.lit(self.version + 1)))

    def merge_changes(self, updates: DataFrame, filter_df: DataFrame) -> None:
        """Upsert only new or changed rows. Every row in `updates` must match a row in `filter_df`."""
        existing = self.read(filter_df).drop("written")
        updates = updates.select(*existing.columns)
        self.merge(updates.subtract(existing) if self.version else updates)


def _select_segments_to_compact(segments: dict[str, int]) -> list[str]:
    size_tiers = defaultdict(list)
    for name, size in segments.items():
        size_tiers[int(log(size + 1, SEGMENTS_PER_COMPACTION))].append(name)
    return next(
        (
            names
            for names in size_tiers.values()
            if len(names) >= SEGMENTS_PER_COMPACTION
        ),
        [],
    )
