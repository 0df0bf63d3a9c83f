"""Column expressions for timestamps, text, JSON documents and wire formats. All run in the JVM."""
