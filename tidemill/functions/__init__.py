"""Column expressions with no built-in Spark equivalent. All of them run in the JVM."""
