"""Structured Streaming jobs: incremental event ingest, daily port activity,
run alerts delivered once, and hourly quality counts."""
