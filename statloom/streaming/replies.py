"""Streaming job that decodes SDMX replies from the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from statloom.operators.replies import decode_replies, panel_columns
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.sdmx_messages import is_readable
from statloom.streaming.runner import LandingStream

_SCHEMA = (
    "message_id bigint, region string, type_indicator string, indicator_value double, date_from date,"
    " date_to date, status string, unreadable_text string, outcome string"
)


def stream_sdmx_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream SDMX replies, including retries, and append each to the monthly panel exactly once."""
    return ReplyPanelStream(
        spark, output_dir or new_shared_folder(spark, "reply-stream")
    ).run(input_dir, every)


class ReplyPanelStream(LandingStream):
    """Appends decoded observations to `rows/outcome=panel` and unparseable replies to `rows/outcome=quarantine`.

    A single file sink writes both partitions, so each reply is parsed once and each micro-batch commits atomically.
    """

    def writer(self, landing_dir: str) -> DataStreamWriter:
        replies_df = decode_replies(
            self.landed(landing_dir, "sdmx_messages").select("message_id", "xml_text")
        )
        observations_df = replies_df.select(
            "message_id", "status", "unreadable_text", F.inline_outer("observations")
        )
        outcome = (
            F.when(is_readable(), "panel").otherwise("quarantine").alias("outcome")
        )
        output_df = observations_df.where(F.col("decodable") | ~is_readable()).select(
            "message_id", *panel_columns(), "status", "unreadable_text", outcome
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.folder}/rows")
        )

    def read(self) -> DataFrame:
        return self._stored("panel").drop("status", "unreadable_text", "outcome")

    def quarantine(self) -> DataFrame:
        """Return the replies quarantined so far, each with its `status` and full raw text."""
        return self._stored("quarantine").select(
            "message_id", "status", "unreadable_text"
        )

    def _stored(self, outcome: str) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(f"{self.folder}/rows")
            .where(F.col("outcome") == outcome)
        )
