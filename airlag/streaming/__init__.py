"""Structured Streaming jobs: staging files as they arrive, reports kept up to date, and
current-flight upserts and duplicate removal over a stream of flight records."""
