"""Jobs that process card payments."""
