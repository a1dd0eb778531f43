"""Batch jobs grouped by domain. Each domain's ``queries`` module runs its jobs on a directory of tables."""
