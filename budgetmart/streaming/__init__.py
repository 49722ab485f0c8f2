"""Structured Streaming jobs: ingest, running actuals, upserts and rates as data lands."""
