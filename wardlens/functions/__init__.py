"""Column expressions: they run inside the JVM and whole-stage codegen."""
