"""Clickstream analytics jobs."""
