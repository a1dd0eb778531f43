"""Ingestion from the landing folder into staging: import, raw landing, file profiling and housekeeping."""
