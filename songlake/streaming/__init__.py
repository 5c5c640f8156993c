"""Structured Streaming jobs over the activity log: live counts, dedupe, sessions, state, ingest."""
