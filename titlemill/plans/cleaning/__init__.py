"""Merging, data quality reports and statistics for delivered lines already parsed into columns."""
