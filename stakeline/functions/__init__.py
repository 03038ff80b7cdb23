"""Column expressions that clean and parse published values. All of them run in the JVM."""
