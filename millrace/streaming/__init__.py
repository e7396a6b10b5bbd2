"""Structured Streaming jobs: the sensor snapshot pipeline, running counts and consumers."""
