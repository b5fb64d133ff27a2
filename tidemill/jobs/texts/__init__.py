"""Jobs that process documents, web pages and web logs."""
