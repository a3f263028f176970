"""Scalable query plan patterns: salted joins, durable checkpoints and iteration."""
