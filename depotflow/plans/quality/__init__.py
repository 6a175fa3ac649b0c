"""Data quality profiles, alerts, gates and repairs for write-off records."""
