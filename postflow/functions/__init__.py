"""Column expressions: text, time and JSON. All of them run inside the JVM."""
