"""Readers and writers: Parquet between stages; CSV, fixed-width, ZIP and JSON for external I/O."""
