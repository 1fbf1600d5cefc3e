"""Column -> Column building blocks (JVM-side expressions only, no Python UDFs)."""
