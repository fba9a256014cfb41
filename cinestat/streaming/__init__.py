"""Structured Streaming jobs: ingest arriving extract files and keep the
per-year credit counts current.  Both survive stops and restarts through
their checkpoint folders and write their outputs idempotently."""
