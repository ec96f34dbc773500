"""Topic publishing and consumption, plus log and consumer group monitoring."""
