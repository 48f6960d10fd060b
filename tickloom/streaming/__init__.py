"""Structured Streaming jobs and the service that runs the two main jobs together."""
