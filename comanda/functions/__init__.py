"""Column expressions for handling dirty data consistently across jobs. All run in the JVM."""
