"""Parquet stores that uploads and streams write to."""
