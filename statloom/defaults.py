"""Default job parameters. Each can be overridden through an argument of the jobs that use it."""

from datetime import UTC, date, datetime

# End date used to close open validity intervals.
RUN_DATE = date(2025, 1, 1)

# Base URL for resolving relative links on fetched pages.
SITE_URL = "https://bank.example"

# Timestamp that splits an archive into an earlier and a later load.
CUTOFF_TIMESTAMP = datetime(2024, 7, 1, tzinfo=UTC)
