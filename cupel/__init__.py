"""Cupel turns raw files and event streams into validated Bronze, Silver and Gold tables on Spark."""

__version__ = "0.1.0"
