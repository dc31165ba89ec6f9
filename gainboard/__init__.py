"""Progress tracking for team competitions, from periodic snapshots of lifetime counters."""

__version__ = "0.1.0"
