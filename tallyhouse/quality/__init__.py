"""Data quality assertions, monitors and audits. They report on data and never modify it."""
