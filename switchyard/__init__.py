"""switchyard: contact-centre intake on Spark.

Turns raw landed files (transcription exports, conversation-detail pages,
event feeds, id requests, CSV exports) and curated routing tables into
analytics tables and per-tenant work manifests, using DataFrame operators
that partition, shuffle and spill like any other Spark job.

Subpackages:

* ``functions``  -- ``Column`` -> ``Column`` helpers (text rules, JSON, paths, hashes).
* ``sources``    -- readers that turn object listings into document rows.
* ``operators``  -- contract ingest, id extraction, routing and manifest operators.
* ``sinks``      -- partitioned Parquet and manifest writers.
* ``plans``      -- end-to-end jobs composed from the operators.
* ``streaming``  -- Structured Streaming versions of the file-driven jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers that run on executors (accent removal, record splitting,
# CSV parsing) are shipped with each task, so executors do not need this
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
