"""Structured Streaming jobs: file-stream ingest and running counts that survive stop and restart."""
