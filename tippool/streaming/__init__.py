"""Structured Streaming jobs that update tables incrementally.

Payouts must be correct however late the data arrives, so no job uses a watermark. State is kept in
the stored tables, which avoids unbounded streaming state. Each micro-batch recomputes only the
affected employees, hours or venue-days and writes them as revisions under its batch ID. Writes are
idempotent, so a batch can safely be replayed after a restart.
"""
