"""Titlemill: Spark pipelines for ingesting, warehousing and analysing job-title data."""
