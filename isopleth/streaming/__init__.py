"""Streaming jobs that incrementally update stored tables as files arrive.

Results match those of the batch jobs regardless of arrival order, micro-batch boundaries and restarts.
Late data is always accepted, so there are no watermarks. Each job stores its checkpoint and tables in one directory
and processes micro-batches idempotently.
"""
