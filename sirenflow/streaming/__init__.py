"""Structured Streaming jobs. Each ``start_*`` returns a running query; each
``run_*`` drives one to completion over the available input (``availableNow``)
and returns the resulting table, which is how backfills and tests use them."""
