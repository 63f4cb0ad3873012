"""Column expressions for timestamps, positions, measurements and JSON. All of them run in the JVM."""
