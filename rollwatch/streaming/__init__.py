"""Streaming jobs that incrementally update stored tables as records, lines and claims arrive.

The tables are plain Parquet with one partition per micro-batch, containing only the rows that batch
inserted or updated. A batch reads earlier partitions and overwrites its own, so retries are
idempotent. These jobs accept arbitrarily late data, so none uses a watermark.
"""
