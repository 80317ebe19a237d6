"""Tests that streaming results are unaffected by arrival order, restarts and replayed batches."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from statloom.plain_sql import load_statement
from statloom.streaming import stream_page_changes, stream_sdmx_panel
from statloom.streaming.arrivals import ArrivalCountStream
from statloom.streaming.board import LatestObservationStream
from statloom.streaming.decoding import DecodeStream
from statloom.streaming.pages import PageChangeStream
from statloom.streaming.rates import RateIntervalStream
from statloom.streaming.replies import ReplyPanelStream
from tests import brute_force
from tests.support import assert_same_rows, run_sql

NUM_BATCHES = 3
OPEN_INTERVALS_SQL = f"""
    SELECT * REPLACE (lead(date_from) OVER (PARTITION BY source_id ORDER BY date_from) AS date_to)
    FROM ({load_statement("stream_rate_intervals")})
"""


def write_landing_batch(
    input_dir: str, table_name: str, landing_dir: Path, batch_index: int
) -> Path:
    """Write a random subset of a table to the landing directory to simulate out-of-order arrival."""
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    shuffled_indices = Random(0).sample(range(len(table)), len(table))
    path = landing_dir / f"{table_name}.parquet" / f"{batch_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.take(shuffled_indices[batch_index::NUM_BATCHES]), path)
    return path


def load_all_panel_rows(input_dir: str) -> list[tuple]:
    replies = brute_force.read_replies(input_dir)
    return [
        (row["message_id"], *panel_row)
        for row in replies
        for panel_row in row["reply"].panel_rows()
    ]


@pytest.mark.parametrize(
    ("stream_type", "tables", "sql"),
    [
        (RateIntervalStream, ["rate_rows"], OPEN_INTERVALS_SQL),
        (PageChangeStream, ["fetched_pages"], load_statement("stream_page_changes")),
        (
            LatestObservationStream,
            ["sdmx_series"],
            load_statement("stream_latest_observation"),
        ),
        (ArrivalCountStream, ["sdmx_series"], load_statement("stream_arrival_windows")),
        (
            DecodeStream,
            ["sdmx_series", "code_lists"],
            load_statement("stream_decode_join"),
        ),
    ],
    ids=["intervals", "pages", "board", "arrivals", "decoding"],
)
def test_stream_matches_sql_with_late_data_and_replayed_batch(
    spark, odd_dir, tmp_path, stream_type, tables, sql
):
    class FailingAfterUpdate(stream_type):
        def update(self, batch):
            super().update(batch)
            raise ConnectionError("lost the cluster")

    landing_dir = tmp_path / "landing"
    result_dir = str(tmp_path / "result")
    for batch_index in range(NUM_BATCHES):
        for table_name in tables:
            write_landing_batch(odd_dir, table_name, landing_dir, batch_index)
        if batch_index == 1:
            with pytest.raises(Exception, match="lost the cluster"):
                FailingAfterUpdate(spark, result_dir).run(str(landing_dir))
        else:
            result_df = stream_type(spark, result_dir).run(str(landing_dir))
    assert_same_rows(result_df, run_sql(odd_dir, sql))


def test_replies_are_appended_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    stream = ReplyPanelStream(spark, str(tmp_path / "result"))
    for batch_index in range(NUM_BATCHES):
        write_landing_batch(odd_dir, "sdmx_messages", tmp_path / "landing", batch_index)
        stream.run(str(tmp_path / "landing"))
        if batch_index == 1:
            # Simulate a crash after writing the batch but before committing it to the checkpoint.
            (tmp_path / "result" / "_progress" / "commits" / "1").unlink()
            (tmp_path / "result" / "_progress" / "commits" / ".1.crc").unlink(
                missing_ok=True
            )
    assert_same_rows(stream.read(), load_all_panel_rows(odd_dir))
    unreadable_replies = [
        row for row in brute_force.read_replies(odd_dir) if row["reply"].status != "ok"
    ]
    assert_same_rows(
        stream.quarantine(),
        [
            (row["message_id"], row["reply"].status, row["xml_text"])
            for row in unreadable_replies
        ],
    )


def test_single_file_table_can_be_streamed(spark, sample_dir):
    assert_same_rows(
        stream_sdmx_panel(spark, sample_dir), load_all_panel_rows(sample_dir)
    )


def test_new_file_with_old_modification_time_is_not_skipped(spark, odd_dir, tmp_path):
    for batch_index in range(NUM_BATCHES):
        path = write_landing_batch(
            odd_dir, "fetched_pages", tmp_path / "landing", batch_index
        )
        if batch_index:
            os.utime(path, (1_000_000, 1_000_000))
        result_df = stream_page_changes(
            spark, str(tmp_path / "landing"), str(tmp_path / "result")
        )
    assert_same_rows(result_df, run_sql(odd_dir, load_statement("stream_page_changes")))
