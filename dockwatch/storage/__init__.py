"""Parquet tables that persist job state between runs."""
