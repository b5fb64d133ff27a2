"""Jobs that process car telemetry readings."""
