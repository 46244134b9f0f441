"""Data sources and sinks: files, topics and tables."""
