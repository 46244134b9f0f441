"""Approximate profiling of large tables using compact, mergeable sketches."""
