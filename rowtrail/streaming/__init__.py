"""Structured Streaming jobs that incrementally update stored tables.

Late rows must never be dropped, so there is no watermark for Spark to expire state with. State is
instead kept in stored tables, where it can grow beyond executor memory. Each table is published
together with the ID of its last processed micro-batch, which makes batch retries idempotent.
"""
