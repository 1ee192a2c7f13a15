"""Column expressions for value-level and record-level rules, all evaluated in the JVM."""
