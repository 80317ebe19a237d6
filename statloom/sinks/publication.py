"""Write-audit-publish for a plain Parquet folder, which is only replaced by a complete, validated version.

Spark's overwrite mode deletes the old files before writing the new ones. Instead, the new table is written to a
staging folder and then renamed into place. This requires a file system with atomic directory renames, such as HDFS.
"""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.files import list_names, rename


@dataclass(frozen=True)
class PublishedTable:
    """The table in `folder`. New versions are staged in `<folder>-drafts`, old ones archived in `<folder>-history`."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: str

    def read(self) -> DataFrame:
        """Read the published table, or the latest archived version if a run failed between the two renames."""
        archived = [
            f"{self.folder}-history/{name}"
            for name in list_names(self.spark, f"{self.folder}-history")
        ]
        return self._scan(
            self.folder
            if list_names(self.spark, self.folder) or not archived
            else archived[-1]
        )

    def replace(self, rows: DataFrame, validate: Callable[[DataFrame], None]) -> None:
        """Publish `rows`. `validate` receives the staged data before it becomes visible and can raise to abort."""
        staging_dir = f"{self.folder}-drafts/{uuid4().hex[:12]}"
        rows.write.partitionBy(self.partition_by).parquet(staging_dir)
        validate(self._scan(staging_dir))
        if list_names(self.spark, self.folder):
            version = (
                max(
                    map(int, list_names(self.spark, f"{self.folder}-history")),
                    default=0,
                )
                + 1
            )
            rename(self.spark, self.folder, f"{self.folder}-history/{version:06d}")
        rename(self.spark, staging_dir, self.folder)

    def _scan(self, folder: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder)
            .select(*StructType.fromDDL(self.schema).names)
        )
