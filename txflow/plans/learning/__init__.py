"""Machine learning models trained on the transactions."""
