"""Structured Streaming jobs: the service's three stages and their fusions."""
