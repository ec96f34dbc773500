"""Data quality, dead letters and reconciliation."""
