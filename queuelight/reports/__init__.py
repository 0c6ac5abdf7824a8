"""Reports computed from the reporting tables."""
