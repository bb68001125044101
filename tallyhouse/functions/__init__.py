"""Column expressions for text, money and dates. All of them run inside the JVM."""
