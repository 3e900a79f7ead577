"""Column expressions for text, JSON, time and wire formats. All of them run in the JVM."""
