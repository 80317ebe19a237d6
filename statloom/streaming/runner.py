"""Base classes for streaming files from a landing directory into output tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from statloom.sources.tables import TABLE_SCHEMAS

_SOURCE_OPTIONS = {
    # Process a backlog in micro-batches of about 1 TiB.
    "maxBytesPerTrigger": 1 << 40,
    # By default Spark skips files more than a week older than the latest file it has seen.
    "maxFileAge": "36500d",
    # A fetcher may write each delivery to its own subdirectory.
    "recursiveFileLookup": True,
}


class LandingStream(ABC):
    """A stream that incrementally updates `output_dir` from Parquet files arriving in a landing directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def writer(self, landing_dir: str) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        If `trigger_interval` is set, poll for new files at that interval; otherwise process available files and stop.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.writer(landing_dir)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/_progress")
        )

    def run(self, landing_dir: str, trigger_interval: str | None = None) -> DataFrame:
        """Start the stream, wait for it to terminate and return its output."""
        self.start(landing_dir, trigger_interval).awaitTermination()
        return self.read()

    def landed(self, landing_dir: str, table_name: str) -> DataFrame:
        """Stream a landing table with its declared schema. The path is a glob, so it can also match a single file."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
            **_SOURCE_OPTIONS
        )
        return reader.parquet(f"{landing_dir}/{table_name}.{{parquet}}")


class MergingStream(LandingStream):
    """A stream whose micro-batches are merged into output tables.

    Late rows must not be dropped, so there is no watermark to evict state. State is therefore kept in
    tables rather than in an unbounded state store. Every merge is idempotent, which turns Spark's
    at-least-once `foreachBatch` into exactly-once results.
    """

    @abstractmethod
    def arrivals(self, landing_dir: str) -> DataFrame:
        """Return the streaming input, limited to the rows and columns that `update` needs."""

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the output. Must be idempotent."""

    def writer(self, landing_dir: str) -> DataStreamWriter:
        return self.arrivals(landing_dir).writeStream.foreachBatch(
            lambda batch_df, _: self.update(batch_df)
        )
