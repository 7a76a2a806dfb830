"""Structured Streaming versions of staging, the state-year rollup and the null-key monitor.

Raw release files landing in a folder are read as a stream with the declared
raw schema. Progress lives in a checkpoint folder, so a stopped query
resumes where it left off; sinks are exactly-once (the Parquet file sink's
commit log) or idempotent per micro-batch id.
"""
