"""Live tables, alerts and derived streams."""
