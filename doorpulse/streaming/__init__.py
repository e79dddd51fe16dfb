"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job has two entry points. ``start_...`` watches an inbox directory and returns the running query.
``stream_...`` backfills from stored tables by replaying them through the same query.

Readings can arrive arbitrarily late and must still be counted, so no job sets a watermark. Without one,
streaming state could never be evicted, so all queries are stateless. Each micro-batch is aggregated
independently and merged into only the affected partitions (days or door buckets) of the target tables.
"""
