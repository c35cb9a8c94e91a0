"""Streaming jobs that incrementally update a stored table as rows arrive.

Each job processes the files added since its last run with the same ``out_dir``, then stops and
returns the table. Late rows are never dropped, and restarts cause no data loss or duplicates.
"""

from chartloom.streaming.late_rows import merge_late_chart_rows
from chartloom.streaming.readings import (
    stream_hourly_rollup,
    stream_lab_tokens,
    stream_stay_sequences,
)
from chartloom.streaming.runs import stream_run_metrics

__all__ = [
    "merge_late_chart_rows",
    "stream_hourly_rollup",
    "stream_lab_tokens",
    "stream_run_metrics",
    "stream_stay_sequences",
]
