"""Column expressions shared by all jobs. Each takes column names and runs in the JVM, without Python UDFs."""
