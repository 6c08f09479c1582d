"""Writers: partitioned Parquet tables and per-location JSON manifests."""
from switchyard.sinks.manifests import write_manifests, read_manifests

__all__ = [ "write_manifests", "read_manifests"]
