"""Restartable jobs invoked by a scheduler: ingest, backfill, transform and monitor."""
