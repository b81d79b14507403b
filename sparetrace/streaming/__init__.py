"""Structured Streaming jobs and incremental maintenance of journeys."""
