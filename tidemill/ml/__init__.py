"""Lightweight models that are fitted with aggregations, stored as rows and applied to batch or streaming data."""
