"""Data sources and sinks: Parquet folders, databases, JSON Lines and shared storage."""
