"""DataFrame transformations that Spark does not provide, or whose built-in versions stall on hot keys."""
