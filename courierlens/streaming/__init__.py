"""Structured Streaming jobs: landing, live window tables and stream joins."""
