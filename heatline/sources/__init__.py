"""Readers and writers: Parquet tables, the topic (or a folder standing in for
it), append and per-batch sinks, and the versioned alert-history store."""
