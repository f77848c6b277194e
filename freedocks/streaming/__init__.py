"""Structured Streaming jobs: first readings and monthly totals kept current, restart-safe ingest."""
