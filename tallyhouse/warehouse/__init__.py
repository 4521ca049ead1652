"""The warehouse models: cleaned staging views, the star schema and the reports."""
