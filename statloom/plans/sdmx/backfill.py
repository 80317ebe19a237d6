"""Backfill all SDMX replies in monthly batches, resumable after an interruption at any point."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.files import write_record, list_records
from statloom.operators.batches import filter_to_batch, collect_batch_starts
from statloom.operators.replies import flatten_series
from statloom.sinks.parquet import read_partitions
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.sdmx_messages import is_readable, read_messages
from statloom.sources.tables import read_table

_RECEIPT_COLUMNS = ("status", "unreadable_text")


def sdmx_backfill_resume(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all replies and return a monthly summary of the stored data.

    The job exercises recovery by simulating a failure: it writes the first pending batch without committing
    it, then resumes using only the state in the output directory. Reruns are idempotent.
    """
    backfill = Backfill(
        read_table(spark, input_dir, "sdmx_messages"),
        output_dir or new_shared_folder(spark, "backfill"),
    )
    if pending := backfill.pending():
        backfill.write_batch(pending[0])
    backfill.run()
    return backfill.summary()


class Backfill:
    """An observation table backfilled from `messages`, with one batch per UTC month of `fetched_at`.

    Each batch overwrites its own partition of `rows` and is committed by a marker in `finished`. An interrupted
    batch is therefore never visible to readers and is rewritten in full. All progress is stored in `folder`.

    A batch is a single write, so each reply is parsed once. `outcome=loaded` holds the observations, plus a row
    with `obs_pos` 0 for each Series or reply that has none. `outcome=quarantined` holds unreadable payloads.
    """

    def __init__(self, messages: DataFrame, folder: str):
        self.spark = messages.sparkSession
        self.folder = folder
        self._messages = messages
        rows = flatten_series(
            read_messages(messages, ["series"]),
            "fetched_at",
            *_RECEIPT_COLUMNS,
            keep_empty=True,
        )
        self._rows = rows.withColumn(
            "outcome", F.when(is_readable(), "loaded").otherwise("quarantined")
        )

    def pending(self) -> list[date]:
        """Return the uncommitted months that have messages, oldest first."""
        return sorted(
            set(collect_batch_starts(self._messages, "month")) - set(self.finished())
        )

    def finished(self) -> list[date]:
        """Return the months that have a commit marker."""
        return [
            date.fromisoformat(name)
            for name in list_records(self.spark, f"{self.folder}/finished")
        ]

    def write_batch(self, month: date) -> date:
        """Write a month's partition without committing it."""
        batch = filter_to_batch(self._rows, month, "month").drop("fetched_at")
        batch.write.parquet(
            self._partition(month), mode="overwrite", partitionBy="outcome"
        )
        return month

    def run(self, max_workers: int = 4) -> None:
        """Load the pending months, up to `max_workers` at a time. Batches start and commit oldest first."""
        write = inheritable_thread_target(self.spark)(self.write_batch)
        with ThreadPoolExecutor(max_workers) as pool:
            for month in pool.map(write, self.pending()):
                commit_marker = {"finished_at": datetime.now(UTC).isoformat()}
                write_record(
                    self.spark,
                    f"{self.folder}/finished",
                    month.isoformat(),
                    commit_marker,
                )

    def observations(self) -> DataFrame:
        """Return the undecoded observations from committed batches."""
        return (
            self._stored()
            .where("outcome = 'loaded' AND obs_pos > 0")
            .drop(*_RECEIPT_COLUMNS, "outcome")
        )

    def quarantine(self) -> DataFrame:
        """Return the unreadable replies from committed batches, each with its `status` and full payload."""
        return (
            self._stored()
            .where("outcome = 'quarantined'")
            .select("message_id", *_RECEIPT_COLUMNS)
        )

    def summary(self) -> DataFrame:
        """Return message and observation counts for each committed month."""
        is_first_row_of_reply = F.expr("coalesce(series_pos, 1) = 1 AND obs_pos <= 1")
        return (
            self._stored()
            .groupBy("batch_month")
            .agg(
                F.count_if(is_first_row_of_reply).alias("messages"),
                F.count_if(~is_readable()).alias("unreadable"),
                F.count_if(F.col("obs_pos") > 0).alias("observations"),
                F.count("value").alias("valid_numbers"),
            )
        )

    def _partition(self, month: date) -> str:
        return f"{self.folder}/rows/batch_month={month.isoformat()}"

    def _stored(self) -> DataFrame:
        schema = (
            self._rows.drop("fetched_at")
            .withColumn("batch_month", F.lit(None).cast("date"))
            .schema
        )
        return read_partitions(
            self.spark,
            f"{self.folder}/rows",
            list(map(self._partition, self.finished())),
            schema,
        )
