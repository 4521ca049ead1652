"""Ingestion into staging: extraction, validation, historical data cleaning and loading."""
