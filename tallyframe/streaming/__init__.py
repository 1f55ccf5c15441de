"""Structured Streaming building blocks: file sources, exactly-once sinks and deduplication."""
