"""Structured Streaming jobs that incrementally update a store's tables.

Loggers can deliver corrections years late and none may be dropped, so there is no watermark.
Without one, Spark could never evict streaming state, which would grow to the size of the full
history. These jobs therefore keep their state in day-partitioned tables, and each micro-batch reads
and rewrites only the affected partitions.
"""
