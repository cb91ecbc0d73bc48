"""Column expressions. All run in the JVM and behave the same in batch and streaming queries."""
