"""Readers and writers: grids (Parquet or CSV exports) and the course store."""
