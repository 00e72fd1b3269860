"""Structured Streaming jobs and the keyed changelog table they maintain."""
