"""Jobs that process the account change stream."""
