"""Readers and writers for Parquet folders, CSV exports, SQL databases and warehouse tables."""
