"""Column expressions. None of them shuffles, starts a job or leaves the JVM."""
