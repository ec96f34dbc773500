"""Simulations of restarts, late data and clock skew, using the archive of the input topic."""
