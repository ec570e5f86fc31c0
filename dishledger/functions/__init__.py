"""Column expressions for JSON, time and money. All of them run inside the JVM."""
