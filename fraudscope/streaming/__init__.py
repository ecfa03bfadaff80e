"""Structured Streaming jobs: request scoring, silver upkeep, rolling profiles and stream metrics."""
