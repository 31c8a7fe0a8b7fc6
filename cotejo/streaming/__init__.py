"""Structured Streaming jobs that incrementally maintain a stored table.

No job drops late data: the final table is the same regardless of arrival order or batch boundaries. Rerunning a job
with the same ``output_dir`` resumes from its checkpoint.
"""

from cotejo.streaming.pages import stream_page_ingest
from cotejo.streaming.portal import stream_current_records, stream_gap_spells
from cotejo.streaming.reconciliation import (
    stream_publication_timeouts,
    stream_reconcile_counts,
)
from cotejo.streaming.warehouse import stream_load_sessions, stream_report_lines

__all__ = [
    "stream_current_records",
    "stream_gap_spells",
    "stream_load_sessions",
    "stream_page_ingest",
    "stream_publication_timeouts",
    "stream_reconcile_counts",
    "stream_report_lines",
]
