"""Structured Streaming versions of the curation and log-reading jobs.

Sources are folders that new Parquet files land in; every query keeps a
checkpoint, so a restarted query resumes where it stopped without losing or
repeating rows.  Sinks are Parquet file sinks (exactly-once through their
commit log) or idempotent per-epoch overwrites.
"""
