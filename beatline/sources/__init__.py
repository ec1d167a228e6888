"""Readers: the Parquet lake, landed feed pages and the live feed."""
