"""Structured Streaming jobs: raw ingest, cleansing, alert history and monitors.

Every stream has its own checkpoint, so each resumes after a stop from its last
committed micro-batch.  Per-batch writes are idempotent: re-running a batch
(Spark's at-least-once ``foreachBatch``) leaves the same tables.
"""
