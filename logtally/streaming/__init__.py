"""Shared streaming infrastructure: application ids, exactly-once batches, replay and monitoring."""
