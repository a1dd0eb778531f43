"""Readers for job inputs: Parquet tables, landing folders and large CSV files."""
