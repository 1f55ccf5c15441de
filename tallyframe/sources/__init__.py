"""Data sources and sinks: CSV exports, delivery folders and stored tables."""
