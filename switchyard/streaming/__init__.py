"""Structured Streaming versions of the file-driven jobs.

Each stream reads newly arrived objects, reuses the batch operators inside
``foreachBatch`` and writes its output keyed by micro-batch id, replacing
that batch's folder on replay, so a restart from the checkpoint never adds
rows.  Sources are object streams: ``readStream.format("binaryFile")`` over
a bucket, or a file stream over archive tables of landed objects.
"""

from switchyard.streaming.streams import (
    object_stream,
    stream_contract_ingest,
    stream_delivery_files,
    stream_event_files,
    stream_unit_lists,
)

__all__ = [
    "object_stream", "stream_delivery_files", "stream_event_files", "stream_unit_lists", "stream_contract_ingest",
]
