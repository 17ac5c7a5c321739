"""Native column expressions. These functions take and return Spark columns and are evaluated in the JVM."""
