"""Default date parameters for jobs, based on the March 2025 competition."""

from datetime import datetime

# Fallback timestamp for documents with no fetch time. Scheduled runs pass their own run time.
RUN_TIME = datetime(2025, 4, 2)

THIRD_WEEK = datetime(2025, 3, 17)
LAST_WEEK = datetime(2025, 3, 24)
