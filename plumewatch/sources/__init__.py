"""Data sources and sinks: CSV files, messages, topics and Parquet tables."""
