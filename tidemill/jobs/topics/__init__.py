"""Jobs that consume message log topics. Payloads are raw bytes and may be malformed."""
