"""Data sources and sinks: Parquet tables, CSV imports and exports, and SQL databases."""
