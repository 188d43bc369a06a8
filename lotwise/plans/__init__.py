"""Multi-step jobs that write their results: setup, ingestion, loads, corrections and report runs."""
