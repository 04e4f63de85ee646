"""Column expressions. All except ``text.normalise_name`` run inside the JVM."""
