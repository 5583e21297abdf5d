"""Data sources and sinks for Parquet, CSV and relational databases."""
