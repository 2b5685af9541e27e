"""Column expressions for times, numbers and CSV text. All of them run inside the JVM."""
