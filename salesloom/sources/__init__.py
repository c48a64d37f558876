"""Data sources and sinks: Parquet, JDBC, CSV, JSON and the data lake."""
