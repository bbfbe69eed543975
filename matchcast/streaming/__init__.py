"""Structured Streaming jobs: picks, odds snapshots and calibration metrics kept up to date from feeds
read as streams, with checkpointed state and idempotent sinks."""
