"""Column expressions. Everything here compiles to JVM-side Catalyst expressions."""
