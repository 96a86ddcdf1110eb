"""Incremental ingest with Structured Streaming: deliveries arrive as files in a landing folder."""
