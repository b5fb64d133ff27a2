"""Jobs that process a shop's web and in-store orders."""
