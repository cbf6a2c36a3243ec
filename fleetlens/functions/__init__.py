"""Column-level building blocks, all JVM-side except the varint decoder."""
