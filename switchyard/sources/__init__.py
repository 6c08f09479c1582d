"""Readers that turn object listings into document, record and id rows.

Every reader takes a *file listing*: a DataFrame with at least ``path``
(object key, STRING) and ``content`` (BINARY), the shape produced by
Spark's ``binaryFile`` source (see :func:`object_files`) and by tables that
archive landed objects.  Paths are compared as keys, so readers never
depend on how the listing was produced.
"""

from switchyard.sources.documents import (
    object_files,
    under_directory,
    decode_documents,
    scan_json_documents,
    scan_quarantine,
    scan_landing_day,
    scan_landing_file,
    landing_day_listing,
)
from switchyard.sources.concatenated import scan_concatenated_json
from switchyard.sources.requests import scan_id_lists, scan_csv_ids, scan_lookup_requests

__all__ = [
    "object_files", "under_directory", "decode_documents", "scan_json_documents", "scan_quarantine",
    "scan_landing_day", "scan_landing_file", "landing_day_listing", "scan_concatenated_json",
    "scan_id_lists", "scan_csv_ids", "scan_lookup_requests",
]
