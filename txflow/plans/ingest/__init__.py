"""Ingestion of messages and records into validated, enriched and aggregated tables."""
