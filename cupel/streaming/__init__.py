"""Structured Streaming jobs that incrementally update the lake's layers from topics and landing directories."""
