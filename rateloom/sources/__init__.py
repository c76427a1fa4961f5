"""Readers and writers for the raw lake, the tick logs, the Parquet tables and the published views."""
