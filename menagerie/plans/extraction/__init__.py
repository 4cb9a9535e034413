"""Extract flat datasets from API responses."""
