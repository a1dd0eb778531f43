"""Storage for jobs: shared scratch space and atomically published Parquet tables."""
