"""Tidemill: batch and streaming analytics, written as ordinary PySpark jobs."""

__version__ = "0.1.0"
