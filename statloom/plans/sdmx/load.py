"""Load SDMX XML replies into a decoded monthly panel by region and indicator type."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.latest import keep_latest
from statloom.operators.parsing import repartition_if_small
from statloom.operators.replies import decode_replies, panel_rows
from statloom.session import run_concurrently
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder, scratch_store
from statloom.sources.sdmx_messages import is_readable, read_messages
from statloom.sources.tables import read_table


def get_latest_readable_replies(replies: DataFrame, *columns: str) -> DataFrame:
    """Return `message_id` and `columns` from the latest readable reply for each selection."""
    order_by = ["fetched_at", "message_id"]
    readable = replies.where(is_readable()).select("selection_id", *order_by, *columns)
    return keep_latest(readable, ["selection_id"], order_by).drop("fetched_at")


def sdmx_panel_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the observations from each selection's latest readable reply to `panel`.

    Observations with an unknown region or type code are dropped; an unknown month leaves the dates null.
    `report` has one row per reply with its status and, for published replies, counts of both cases. The first
    pass only validates the replies, to avoid decoding those that won't be published.
    """
    output_dir = output_dir or new_shared_folder(spark, "sdmx-panel")
    messages = read_table(spark, input_dir, "sdmx_messages")
    with scratch_store(spark, "newest-replies") as store:
        statuses = store(
            read_messages(repartition_if_small(messages), parts=()).drop(
                "unreadable_text"
            )
        )
        latest_messages = messages.join(
            store(get_latest_readable_replies(statuses).select("message_id")),
            "message_id",
            "left_semi",
        )
        replies = store(
            decode_replies(
                repartition_if_small(latest_messages, read_from=messages)
            ).drop("unreadable_text")
        )
        unknown_months = F.array_size(
            F.filter("observations.date_from", F.isnull)
        ).alias("unknown_months")
        error_counts = replies.select(
            "message_id", "undecodable_series", unknown_months
        )
        publish_report = partial(
            write_report,
            statuses.select("message_id", "selection_id", "status").join(
                error_counts, "message_id", "left"
            ),
            f"{output_dir}/report",
            unreadable_messages=F.count_if(~is_readable()),
            series_with_unknown_codes=F.sum("undecodable_series"),
            unknown_months=F.sum("unknown_months"),
        )
        publish_panel = partial(
            overwrite, panel_rows(replies, "selection_id"), f"{output_dir}/panel"
        )
        return run_concurrently(spark, publish_panel, publish_report)[0]
