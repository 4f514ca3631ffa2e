"""Data sources and sinks: schema definitions, topics and Parquet tables."""
