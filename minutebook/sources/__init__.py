"""Data sources and sinks: input datasets, day-partitioned tables and file-backed topics."""
