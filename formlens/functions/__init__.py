"""Column expressions. Everything here runs inside the JVM and needs no shuffle."""
