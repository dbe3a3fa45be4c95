"""Data sources and sinks: explicit schemas, Parquet, JSON Lines and synthetic passenger data."""
