"""Structured Streaming jobs: continuous ingest and a continuously maintained ledger state."""
