"""Incremental maintenance jobs that update stored tables without a full rebuild."""
