"""Readers and writers for tables, file formats, message logs, databases and the catalog."""
