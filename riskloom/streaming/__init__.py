"""Structured Streaming jobs that keep stored tables up to date.

Payments may arrive months late and must still be processed, so no watermarks are used. Per-row
state for deduplication and stream-stream joins is kept in Spark's state store. Each micro-batch
appends its rows under its own load name, which makes replays idempotent, and the appended rows
are merged on read.
"""
