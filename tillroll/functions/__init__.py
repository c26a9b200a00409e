"""Column expressions. All are composed of Spark built-ins and run in the JVM."""
