"""Default dates for the built-in queries, describing a single nightly run."""

from datetime import date, datetime

# Date of the last staging load, where the next incremental extract starts.
CUTOFF = date(2025, 1, 25)

# First date with no orders in the source yet, and the timestamp of that nightly load.
TODAY = date(2025, 2, 1)
LOAD_TIME = datetime(2025, 2, 1, 1)
