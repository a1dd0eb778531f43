"""Models that enrich the warehouse: count imputation, related-title recommendation, and title clustering."""
