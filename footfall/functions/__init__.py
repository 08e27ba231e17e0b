"""Column expressions for timestamps, URLs, status codes and network addresses. All run inside the JVM."""
