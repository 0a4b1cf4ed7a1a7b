"""Streaming jobs that incrementally update lake tables.

Quotes can arrive days late and must still be processed, so there is no watermark, and without one
Spark's state store would grow unbounded. Each stream therefore keeps its state in date-partitioned
lake tables, and a micro-batch rewrites only the affected partitions. The results do not depend on
arrival order, batching or restarts.
"""
