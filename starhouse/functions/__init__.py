"""Column expressions for parsing dirty values. All use built-ins, so rows never leave the JVM."""
