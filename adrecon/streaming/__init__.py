"""Structured Streaming jobs: ingest and validate landed reports as they
arrive, and keep running totals and the cost match current as delivery rows
stream in.  Every job checkpoints its progress and state, so a stopped or
failed run restarts where it left off without losing or repeating rows."""
