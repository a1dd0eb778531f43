"""Staging-to-warehouse loads, updates, integrity checks and alternative table layouts."""
