"""Idempotent jobs that load, merge, repair and compact stored data."""
