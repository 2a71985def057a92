"""Readers and writers for JSON drops and Parquet tables, and the data lake layout."""
