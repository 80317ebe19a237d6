"""Structured Streaming jobs that incrementally update a result table as files land in the input directory.

Each job processes any new files and returns the result table. Progress is checkpointed in `output_dir`, so the
next run with the same directory resumes where the last one stopped. If `every` is set to a trigger interval,
such as '5 minutes', the job keeps running instead.

A micro-batch rewrites only the affected buckets of the result. The bucket count is fixed on the first run and by
default is sized for the data landed so far, so set `buckets` explicitly for a stream that starts small.
"""

from statloom.streaming.arrivals import stream_arrival_windows
from statloom.streaming.board import stream_latest_observation
from statloom.streaming.decoding import stream_decode_join
from statloom.streaming.pages import stream_page_changes
from statloom.streaming.rates import stream_rate_intervals
from statloom.streaming.replies import stream_sdmx_panel

__all__ = [
    "stream_arrival_windows",
    "stream_decode_join",
    "stream_latest_observation",
    "stream_page_changes",
    "stream_rate_intervals",
    "stream_sdmx_panel",
]
