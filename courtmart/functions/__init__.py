"""Column expressions that parse and clean individual values. All of them run natively in the JVM."""
