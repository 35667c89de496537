"""Restartable Structured Streaming jobs over the status queues, and publishing to them."""
from migrascope.streaming.status_stream import (
    current_verdicts,
    ingest_events,
    maintain_verdicts,
    status_stream_verdict,
    stream_status,
)

__all__ = [
    "current_verdicts",
    "ingest_events",
    "maintain_verdicts",
    "status_stream_verdict",
    "stream_status",
]
