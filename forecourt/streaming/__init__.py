"""Structured Streaming jobs for ingestion, listing state, the price trend feed and scoring."""
