"""Structured Streaming jobs that update tables incrementally as pages and records arrive.

Records can arrive days late and out of order and must not be dropped, so no watermarks are used.
All state consists of order-independent aggregates. Spark partially aggregates before the shuffle,
so a hot title key contributes only one row per task. Each micro-batch is written exactly once.
"""
