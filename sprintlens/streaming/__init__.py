"""Structured Streaming jobs: live sprints, live status and continuous CSV ingest."""
