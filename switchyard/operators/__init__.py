"""DataFrame operators: contract ingest, id extraction, routing, manifests."""
