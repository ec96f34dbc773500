"""Batch and streaming analytics for a feed of payment transactions, on Apache Spark."""

__version__ = "0.1.0"
