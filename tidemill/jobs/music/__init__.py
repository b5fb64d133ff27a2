"""Jobs that analyze listeners and song plays."""
