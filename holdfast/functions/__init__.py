"""Column expressions. All of them are evaluated in the JVM, and none triggers a Spark job."""
