"""Column expressions shared by operators and reports. All of them run inside the JVM."""
