"""Reusable DataFrame transformations for the jobs, designed to tolerate key skew."""
