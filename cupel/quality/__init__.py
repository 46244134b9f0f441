"""Data quality checks, their saved results, and the quality gate that allows or blocks promotion."""
