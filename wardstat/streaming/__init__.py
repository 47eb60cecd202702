"""Incremental and streaming jobs: restartable upserts, Structured
Streaming with keyed state, and once-only page ingestion."""
