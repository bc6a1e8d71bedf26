"""Readers and writers: parquet tables, raw CSV lines, model bundles, run summaries."""
