"""Streaming jobs.

Results are independent of micro-batch boundaries and ordering, so these jobs can't use a watermark
to drop late rows. State that grows over time is instead stored in tables partitioned by day, and
each batch accesses only the partitions it has rows for. The exception is
`ships.keep_closed_pushes`, which expects an ordered feed.

Every batch handler is idempotent, so restarting from a checkpoint gives exactly-once results.
"""
