"""Fraud signals, account networks and analyst reviews."""
