"""Column expressions built from Spark SQL functions: passenger keys and the
JVM-compatible family hash, message payloads, and named SQL functions."""
