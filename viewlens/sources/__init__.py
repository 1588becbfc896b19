"""Readers and writers: Parquet tables, tab-separated files, nested JSON uploads, warehouse tables."""
