"""Data quality profiles and audits for the source exports."""
