"""Column expressions for the value formats of published statistics. All of them run in the JVM."""
