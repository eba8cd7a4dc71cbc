"""Event ingestion, per-minute rollups and time-series queries on Spark."""

__version__ = "0.2.0"
